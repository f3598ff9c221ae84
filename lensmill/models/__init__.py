"""Models trained on the master data: clustering, index choice, forecasting and anomaly detection."""
