"""Data sources and sinks: input datasets, the landing zone and the warehouse."""
