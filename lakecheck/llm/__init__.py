"""Preparation of training text: filters, deduplication, decontamination, tokens and packing."""
