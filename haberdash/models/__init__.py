"""Machine learning models trained on order history."""
