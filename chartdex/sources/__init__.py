"""Readers: stored tables, run files of the index engine and landed API responses."""
