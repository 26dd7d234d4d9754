"""Test helpers: synthetic data, pure-Python reference implementations and result comparisons."""
