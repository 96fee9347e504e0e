"""Readers, report-sheet parsing and partitioned sinks."""
