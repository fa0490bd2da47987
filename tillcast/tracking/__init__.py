"""Experiment tracking: the metrics log, the model registry, and reports built from them."""
