"""I/O for text datasets, ordered tables, versioned folders and the shared workspace."""
