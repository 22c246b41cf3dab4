"""Machine-learning models that fill gaps left by rule-based processing of the plant data."""
