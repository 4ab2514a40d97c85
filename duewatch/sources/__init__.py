"""Schemas, readers and writers for all file and catalog I/O."""
