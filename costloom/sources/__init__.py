"""Input format readers and storage tables for job results."""
