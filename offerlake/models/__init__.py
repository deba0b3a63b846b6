"""Models trained on job offers, each evaluated against a simple baseline."""
