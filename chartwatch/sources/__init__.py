"""Data sources and sinks: tables, text files, topics and the model store."""
