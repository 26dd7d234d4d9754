"""Plan names, columns, types and sizes from metadata before processing data."""
