"""Text corpus preparation for language model training: filtering, deduplication, tokenization and vector search.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator states otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, including duplicates. Empty input produces empty output.
- Rows that share a ``doc_id`` are treated as one document wherever ids are compared. Rows with a null id are treated
  as one document that sorts last.
- Extra columns pass through unchanged, whatever their names, unless an output column of the same name replaces them.

Nothing else in wardline depends on this package.
"""
