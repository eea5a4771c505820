"""Dropout risk features, models, scoring and evaluation."""
