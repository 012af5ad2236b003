"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns and ignore all others,
regardless of name. Null text is treated as an empty string, and empty input produces an empty result.
"""
