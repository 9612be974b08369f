"""Data sources and sinks: directories, tables, topics and databases."""
