"""Readers for the plain-text line layouts and writers for text outputs."""
