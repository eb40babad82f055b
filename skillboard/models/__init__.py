"""Tournament tools and ML models: team balancing, play styles, forecasts and anomaly detection."""
