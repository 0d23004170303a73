"""I/O for reading extracts, materializing intermediate results and publishing tables."""
