"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, every operator reads ``doc_id`` and ``text`` and handles edge cases the same way:

- Null text is treated as an empty string.
- Rows with a null ``doc_id`` cannot be identified in results and are dropped, including by filters.
- Rows that share a ``doc_id`` are treated as duplicates of one document.
- Other columns are never read, whatever their names. Filters and text transforms pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
