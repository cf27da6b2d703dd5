"""Equipment monitoring: sensor statistics, alerts, health, cleaning and prediction."""
