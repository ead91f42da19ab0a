"""Operators that prepare a text corpus for training a language model.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text``. They share these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- A *document* is a distinct (doc_id, text) pair. Rows with the same pair count as one document,
  not as duplicates of each other.
- *Reading order* is by doc_id, nulls last. Ties between documents are broken by a hash.
- Other columns never affect the result. A passthrough column is overwritten by an output column
  of the same name.
- Empty input produces an empty result with the usual schema.

``queries`` runs each operator on a dataset directory. The rest of Stumpline never imports these.
"""
