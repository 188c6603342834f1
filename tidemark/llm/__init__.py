"""Operators for preparing language-model training text: deduplication, scoring, tagging, mixing, encoding."""
