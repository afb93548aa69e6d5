"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Each input row produces one output row, including duplicate rows and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored, regardless of name. Functions that return documents pass them through unchanged.

Nothing else in the library imports this package.
"""
