"""Preparing training text for language models: cleaning, deduplication, mixing and packing."""
