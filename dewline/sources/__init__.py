"""Data sources and sinks: topics, folders, the registry and stored tables."""
