"""Readers and writers: input tables, delivered files, line feeds and committed outputs."""
