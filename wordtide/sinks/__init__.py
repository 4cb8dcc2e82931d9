"""Output sinks for directories, keyed tables and the console."""
