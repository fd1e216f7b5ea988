"""Readers, ingestion with quarantine, and table sinks and layouts."""
