"""Column-level builders used by measures and filters."""
