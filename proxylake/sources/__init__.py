"""Request data sources and storage for archives, marts and failure records."""
