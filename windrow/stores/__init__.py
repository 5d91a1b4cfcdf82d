"""Output tables: archive, latest state, search index and sinks for rejected records."""
