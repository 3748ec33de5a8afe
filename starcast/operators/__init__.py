"""DataFrame operations that handle key skew."""
