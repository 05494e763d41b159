"""Text corpus preparation for LLM training: filtering, deduplication, scoring and data mixing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and a null ``doc_id`` is a valid id that sorts first.
- Texts of any length are processed without truncation.
- Every input row gets a result. Rows with the same id and text get the same result, and rows
  that only share an id are treated as separate documents.
- Other columns are ignored, or passed through unchanged by filters, regardless of their names.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""
