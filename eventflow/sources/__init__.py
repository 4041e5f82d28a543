"""Readers for the raw event tables, text files, topics and databases."""
