"""Data I/O: declared schemas, the nine sources, CSV, scratch tables and tables updated by key."""
