"""Readers and writers for the claims tables and their outputs."""
