"""Readers and writers for raw files, published outputs and stored tables."""
