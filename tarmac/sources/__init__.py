"""Readers and parsers for raw line tables, and text sinks."""
