"""Statistical models for risk scoring, imputation, forecasting and anomaly detection."""
