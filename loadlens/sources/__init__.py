"""Readers and writers: landed JSON responses and the append-only raw table."""
