"""Operators that prepare text for the training of language models: filters, deduplication, extraction, tokens."""
