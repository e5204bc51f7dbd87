"""Readers for tables and file formats, and writers for publishing job output."""
