"""Text corpus preprocessing for LLM training. The rest of the library does not import this package.

Documents are rows with `doc_id` (long) and `text` columns. There are two kinds of operator:

- Column functions map a text column to a new column. They never shuffle, return one value per
  input row (including duplicates), and do not read or overwrite other columns.
- Table functions return rows keyed by `doc_id` and read only the columns they document. They drop
  rows with a null ID and deduplicate by ID, keeping the lexicographically greatest text.

All operators treat null text as an empty string and never truncate their input text.
"""
