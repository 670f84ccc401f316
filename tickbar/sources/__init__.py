"""Scans and sinks: landed broker responses, entity documents, JDBC and the lake."""
