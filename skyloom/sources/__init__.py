"""Readers and writers: named tables, the raw object store, the observation table."""
