"""Reports on bars, features and predictions."""
