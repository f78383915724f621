"""Source table definitions, raw text file ingestion and versioned output tables."""
