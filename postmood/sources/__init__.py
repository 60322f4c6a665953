"""Readers for the service's inputs: landed tables, the corpus and streams."""
