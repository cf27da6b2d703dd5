"""Service monitoring: latency and error baselines, and anomaly detection against them."""
