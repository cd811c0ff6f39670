"""Readers and writers: raw tables, typed views, CSV exchange and API pages."""
