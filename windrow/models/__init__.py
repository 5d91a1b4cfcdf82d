"""Fitted models: baselines, anomalies, clocks, calibration, clusters, forecasts, devices."""
