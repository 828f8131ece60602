"""Text preprocessing for language model training: filtering, deduplication, mixing and token output.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
See this package's ``README.md`` for the operators. ``jobs`` runs each one on a directory of tables.
"""
