"""Data sources and sinks: input tables, CSV files, the records database and published results."""
