"""Structured Streaming versions of the batch jobs, resumable from a checkpoint."""
