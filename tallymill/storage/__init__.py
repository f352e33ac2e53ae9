"""Output storage: file sinks, versioned tables and scratch space on shared storage."""
