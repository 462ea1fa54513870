"""Readers and writers: listing drops, clean tables, models and metadata."""
