"""Read-only reports over raw and curated data."""
