"""Readers and writers for click tables, score files and stored results."""
