"""Rating prediction models, recommenders and evaluation metrics."""
