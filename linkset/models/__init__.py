"""Models trained on graphs and token sets."""
