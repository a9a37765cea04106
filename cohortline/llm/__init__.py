"""Text corpus preprocessing for language-model training: filtering, deduplication and packing.

Operators take a DataFrame with an id column and a text column, specified by ``id_col`` and
``text_col``. Annotating operators return only the id, as ``doc_id``, and their own output columns,
which avoids name collisions with other input columns. Filtering operators return the input columns
unchanged. All operators treat null text as empty and return an empty result for empty input. Each
text is loaded in full, so memory usage grows with its length, as documented per operator.
"""
