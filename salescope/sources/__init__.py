"""Readers and writers for the store's tables, messages and catalog files."""
