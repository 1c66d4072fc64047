"""Per-device metric forecasting, forecast alerts and accuracy evaluation."""
