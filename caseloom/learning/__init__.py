"""Machine learning models trained on the case history."""
