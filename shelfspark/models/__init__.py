"""Statistical fits, forecasts and trained models."""
