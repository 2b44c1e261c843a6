"""Preparation of text corpora: filtering, classification, deduplication, decontamination and packing."""
