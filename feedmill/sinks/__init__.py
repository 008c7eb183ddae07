"""Writers for files, keyed tables and batched endpoints."""
