"""Table I/O for raw inputs, persisted outputs and shared scratch storage."""
