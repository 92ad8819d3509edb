"""Readers and decoders for the raw inputs: landing tables, broker messages and envelope files."""
