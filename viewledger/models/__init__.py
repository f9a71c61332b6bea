"""Statistical models: similarity, segmentation, effects, forecasting and anomaly detection."""
