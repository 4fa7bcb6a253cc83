"""Data sources and sinks: files, topics, tables, databases and external stores."""
