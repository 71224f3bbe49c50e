"""Model features derived from bars: technical indicators, market context and calendar features."""
