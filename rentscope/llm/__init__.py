"""Preparing text corpora for language-model training: scoring, deduplicating, cleaning, searching, tokenizing."""
