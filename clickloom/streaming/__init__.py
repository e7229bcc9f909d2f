"""Structured Streaming jobs that incrementally update tables as clicks and scores arrive.

Each job processes the files that have arrived since its last run with the same output folder, then
returns the stored table. ``sql/`` defines the expected contents of those tables for the tests.
"""
