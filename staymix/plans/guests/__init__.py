"""Guest analytics: stay preferences, trips, retention and account anomaly detection."""
