SELECT DISTINCT * EXCLUDE (file_id) FROM ingest_sources
