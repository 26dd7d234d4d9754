"""Table sinks that support appends with schema evolution."""
