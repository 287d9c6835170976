"""Weather table updates, gap detection and booking enrichment."""
