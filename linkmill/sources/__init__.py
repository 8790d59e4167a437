"""Readers for crawl files, text outputs, suffix lists and the warehouse tables."""
