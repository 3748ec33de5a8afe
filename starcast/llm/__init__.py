"""Operators that turn a table of documents into training data for language models.

All take a DataFrame with an integer ``doc_id`` and a ``text``, and handle edge cases the same way:

* Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
* Rows with a null ``doc_id`` cannot be identified in the output, so they are dropped.
* Rows that share a ``doc_id`` are duplicates of one document. Each gets an output row, except in
  near-duplicate removal, which keeps only one.
* Texts are never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Reports ignore them; filters and rewrites pass them through.

Nothing else in the library depends on this package.
"""
