"""Table schemas, the ledger reader and the typed ingest job."""
