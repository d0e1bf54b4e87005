"""Storage I/O for input tables, event files, lake tables and scratch space."""
