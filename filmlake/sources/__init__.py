"""Readers and writers: project tables, export CSV folders, metadata cache, marts."""
