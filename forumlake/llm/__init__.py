"""Preparing text and vectors for training language models.

Deduplication, extraction, filtering, scoring and tokenisation of document
tables. Each operator lives in its own module; ``jobs`` applies them to the
tables of a folder.
"""
