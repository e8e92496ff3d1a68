"""Operators that prepare a text corpus for training language models.

Most take a DataFrame of documents with an integer `doc_id` and a `text` column. They share these
conventions, and each operator's docstring lists any others:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- `with_...` functions add columns and preserve every input row, including duplicates and null ids.
  An added column replaces an input column of the same name.
- `drop_...` functions filter rows and leave all columns unchanged.
- All other functions ignore columns that they do not explicitly reference.
"""
