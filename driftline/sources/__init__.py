"""Data sources: live streams, replays of recorded traffic, and files."""
