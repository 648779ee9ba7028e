"""Text preprocessing for language-model training: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame with a ``text`` column and, where results refer to documents, an integer ``doc_id``. Null
text is treated as empty. Operators that add columns overwrite any with the same name and preserve all other columns.
Nothing else in the library depends on this package.
"""
