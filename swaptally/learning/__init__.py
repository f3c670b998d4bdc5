"""Machine learning models of trading behaviour."""
