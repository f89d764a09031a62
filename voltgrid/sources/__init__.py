"""Input tables: declared schemas and readers."""
