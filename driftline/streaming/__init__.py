"""The streaming job and the steps it can run on each micro-batch."""
