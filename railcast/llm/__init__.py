"""Preparation of training text: deduplication, decontamination, filtering, counting, scoring and packing."""
