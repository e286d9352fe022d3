"""Models fitted to historical data: baselines, anomalies, level shifts, load shapes and forecasts."""
