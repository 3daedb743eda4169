"""Text preprocessing for language models: filtering, deduplication, mixing, sharding and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and always process
the full text. Unless documented otherwise, all operators handle edge cases the same way:

- A null text is treated as an empty string.
- A null ``doc_id`` is preserved in the output and sorts last.
- Rows with the same ``doc_id`` and text are duplicates of one document, and each gets the same
  result. Rows with the same ``doc_id`` but different texts get separate results.
- Extra columns are ignored, regardless of their names. Operators that filter rows pass them through unchanged.
- Empty input produces empty output.
"""
