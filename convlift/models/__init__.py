"""Training, tuning, explaining and applying conversion models."""
