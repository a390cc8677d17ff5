"""Idempotent, resumable batch jobs that read inputs and persist results."""
