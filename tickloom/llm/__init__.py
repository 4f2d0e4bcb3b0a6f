"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. In addition
to their own documented behavior, they all follow these conventions:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Per-document results have one row per input row, so duplicate rows get identical results.
- Rows with the same `doc_id` but different text are distinguished by `text_hash`.
- Unused input columns have no effect, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
