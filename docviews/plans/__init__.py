"""Document views, the indexes that store them, and index synchronization."""
