"""DataFrame operators of every layer: lineage, staging, history, gold,
quality, catalog, models and retrieval."""
