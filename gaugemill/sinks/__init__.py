"""Writers for partitioned datasets, upserted tables and the search index."""
