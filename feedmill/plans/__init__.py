"""Batch jobs that process a feed from exported files to published counts."""
