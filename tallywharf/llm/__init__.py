"""Prepare a text corpus for language model training: filtering, deduplication, scoring, mixing and tokenization."""
