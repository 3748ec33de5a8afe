"""Rating models, hyperparameter tuning and recommendation generation."""
