"""Prepare text corpora for training language models: extract, filter, deduplicate, mix and shard.

Documents are rows with ``doc_id`` and ``text`` columns. See the README in this package.
"""
