"""Readers and writers for each lake layer, on any Hadoop-compatible file system."""
