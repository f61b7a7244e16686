"""Table, CSV and topic sources and sinks."""
