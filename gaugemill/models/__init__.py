"""Models trained on the archive: baselines, segments, trends, forecasts and risk scores."""
