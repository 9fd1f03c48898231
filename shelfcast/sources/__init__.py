"""Readers and writers. Every reader validates its columns and returns the declared types."""
