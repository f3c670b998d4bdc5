"""Data quality checks for the models and audits of incoming swaps."""
