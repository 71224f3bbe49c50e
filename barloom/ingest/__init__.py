"""Ingestion and validation rules that determine which bars are stored and which are usable downstream."""
