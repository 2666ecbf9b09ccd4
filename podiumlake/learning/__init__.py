"""Models that impute missing warehouse values. Predictions are stored separately from observed data."""
