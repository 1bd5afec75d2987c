"""Statistical models of subscribers: churn risk, lifetime value, fees, segmentation and subscriber forecasts."""
