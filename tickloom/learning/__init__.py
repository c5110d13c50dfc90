"""Models trained on tick history: forecasting, peer clustering, anomaly detection and market regimes."""
