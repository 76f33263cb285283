"""Web shop CSV exports: strict ingestion, auditing and regional sales metrics."""
