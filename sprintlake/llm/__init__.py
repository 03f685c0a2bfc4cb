"""Text corpus preprocessing for language-model training: filtering, deduplication and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They all handle
edge cases as described in :mod:`sprintlake.llm.documents`. Nothing else in the library imports this package.
"""
