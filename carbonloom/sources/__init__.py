"""Data sources and sinks: the emissions service, files and relational databases."""
