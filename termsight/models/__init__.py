"""Models trained on features and grades, and their evaluation metrics."""
