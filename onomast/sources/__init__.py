"""Readers that parse landing files and stored web pages into rows of raw string values."""
