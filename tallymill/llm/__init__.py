"""Operators that prepare text for training language models. No other package depends on them.

All operators follow these conventions:

- Texts are never truncated, and null text is treated as an empty string.
- Rows with the same id and text are the same document and get the same result. Rows that share
  only the id are different documents. A null id is valid and sorts before all other ids.
- Columns that an operator does not read never affect it, regardless of their names. When it adds
  columns to its input, they overwrite any existing columns of the same name.
"""
