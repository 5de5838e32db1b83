"""Machine learning on telemetry data: depot clustering, forecasting, risk modelling and anomaly detection."""
