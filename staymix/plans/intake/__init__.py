"""Booking ingestion: validation, deduplication, amendments, archiving and profiling."""
