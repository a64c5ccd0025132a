"""Models trained on historical recruiting data."""
