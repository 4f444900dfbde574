"""Data sources and sinks: input tables, landed files, output stores and the warehouse."""
