"""Data sources and sinks: tables, topics, serving databases and shared scratch space."""
