"""General-purpose operators on ordered data that stay parallel under key skew."""
