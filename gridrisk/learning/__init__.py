"""Machine learning models for failure forecasts, power ratings and request points."""
