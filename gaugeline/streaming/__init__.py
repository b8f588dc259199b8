"""Resumable Structured Streaming jobs and state management across micro-batches."""
