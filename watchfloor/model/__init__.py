"""The anomaly model: a feature scaler and an isolation forest, trained and applied on Spark."""
