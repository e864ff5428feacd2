"""Severity models: feature preparation, training, tuning and persistence."""
