"""Readers and writers: CSV by header, landed JSON, registry and archive tables, topics."""
