"""Readers and writers for delivered files, tables and published outputs."""
