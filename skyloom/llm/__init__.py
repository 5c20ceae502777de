"""Operators that turn raw text into training data: filtering, deduplication, mixing, packing and output."""
