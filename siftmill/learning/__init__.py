"""Models that impute values for rejected data or make predictions from clean data."""
