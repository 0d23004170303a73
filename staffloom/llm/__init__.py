"""Text preprocessing for language model training: filtering, deduplication, privacy and tokenization.

The operators take a DataFrame with a ``text`` column, plus ``doc_id`` when documents are compared. Other
columns pass through, unless overwritten by an output column of the same name. ``queries`` applies each
operator to a directory of tables. Nothing else in the library depends on this package.
"""
