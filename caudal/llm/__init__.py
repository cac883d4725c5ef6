"""Operators that prepare text corpora for training language models.

Documents are rows with `doc_id` and `text` columns. Null text is treated as an empty string.
Operators that return their input rows pass all other columns through unchanged, regardless of
name. An input column is only overwritten if the operator adds a column with the same name.

Nothing else in the library depends on this package.
"""
