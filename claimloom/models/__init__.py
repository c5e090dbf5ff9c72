"""Model training jobs for claims data. Each job saves its model and evaluation metrics."""
