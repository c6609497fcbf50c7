"""Table locations, readers and writers."""
