"""Readers and writers for directories, file formats, catalog tables and relational databases."""
