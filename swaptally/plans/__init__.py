"""Batch jobs that load, build, refresh, serve and expire the models."""
