"""Sinks: versioned table store, full refresh and keyed upsert."""
