"""Readers and writers for input tables, raw files, the archive and the Silver tables."""
