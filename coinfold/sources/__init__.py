"""Sources: scans of stored tables and of landed API responses."""
