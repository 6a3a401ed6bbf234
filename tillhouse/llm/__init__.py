"""Prepare text corpora for training language models: filter, deduplicate, redact, tokenize, pack and shard.

The rest of Tillhouse does not depend on this package. Operators take documents as a DataFrame with ``doc_id``
(long) and ``text`` columns, and read no other columns unless documented otherwise.
"""
