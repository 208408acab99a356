"""Operators that prepare training text for language models: filters, duplicate removal, scoring, sharding."""
