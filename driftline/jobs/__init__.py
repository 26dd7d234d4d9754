"""Batch jobs that write to tables. The streaming job runs the same loader on each micro-batch."""
