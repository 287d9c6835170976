"""Data sources and sinks: tables, Avro landing directories, committed outputs and search indexes."""
