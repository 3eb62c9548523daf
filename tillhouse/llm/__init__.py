"""LLM training data preparation: filtering, deduplication, tokenization, batching and sharding.

Nothing else in Tillhouse depends on this package. Unless documented otherwise, operators take
documents with an integer ``doc_id`` and a ``text`` column; see ``documents`` for edge cases.
"""
