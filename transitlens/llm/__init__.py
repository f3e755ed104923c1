"""Text and embedding operators for preparing training data."""
