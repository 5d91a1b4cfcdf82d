"""Batch jobs that write data: archive, state and index maintenance, and message recovery."""
