"""Table readers, run stores, ledger documents and ingest jobs."""
