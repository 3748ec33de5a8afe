"""User and business features, feature matrices and related reports."""
