"""Fleet models: load shape clustering, home similarity, forecasting and anomaly detection."""
