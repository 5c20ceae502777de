"""Structured Streaming versions of the load, the request intake and the monitors."""
