"""Model-agnostic evaluation metrics for scored pairs, and baseline predictors for comparison."""
