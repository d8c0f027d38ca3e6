"""Training, tuning, model storage, run tracking and the model registry."""
