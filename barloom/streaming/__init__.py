"""Structured Streaming jobs that keep bars, indicators, predictions and models up to date."""
