"""Readers and writers for table snapshots, databases, vendor files and persisted state."""
