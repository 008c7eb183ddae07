"""Models trained on curated records."""
