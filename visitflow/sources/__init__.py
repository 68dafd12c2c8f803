"""Readers for the action log, the user dimension and the task queue."""
