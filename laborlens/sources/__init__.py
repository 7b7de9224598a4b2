"""Readers and writers: posting tables, JSON Lines feeds, text lines, sinks."""
