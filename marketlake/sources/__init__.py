"""Readers and writers: raw tables, CSV exports and the versioned table store."""
