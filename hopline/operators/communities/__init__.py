"""Community detection and profiling."""
