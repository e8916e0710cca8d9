"""Readers and writers for source tables, delivered files, persisted stages and exports."""
