"""Card fraud jobs: rule-based alerts, behaviour patterns, feature engineering and model scoring."""
