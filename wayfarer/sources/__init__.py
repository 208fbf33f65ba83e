"""Readers and writers: raw tables with declared schemas, stored model and result tables."""
