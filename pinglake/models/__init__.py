"""Models fitted on the pings: forecasts, imputation, clusters and anomaly scores."""
