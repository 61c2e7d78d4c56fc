"""Readers and writers: datasets, stored tables, topics, registry files and audio files."""
