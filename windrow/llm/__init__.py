"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators
follow these rules, and each documents any additional behavior:

- Rows with a null ``doc_id`` are dropped, since results could not reference them.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Other columns never affect results, regardless of their names. Operators that pass them through
  overwrite any whose names collide with an added column.
"""
