"""Operators that turn a collection of texts into training data: filters, de-duplication, tokens and shards."""
