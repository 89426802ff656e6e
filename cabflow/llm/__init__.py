"""Preparation of text for language-model training: formatting, filtering, deduplication, packing and encoding."""
