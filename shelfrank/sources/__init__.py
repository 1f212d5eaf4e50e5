"""Readers and parsers that turn files and raw text lines into typed rows."""
