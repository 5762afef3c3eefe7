"""Preparation of text corpora for training language models.

Operators take DataFrames and return DataFrames: deduplication (``near_dups``,
``sentence_spans``), quality (``compression_quality``, ``quality_rules``), contamination and
licences (``decontamination``, ``licenses``), tokens (``token_counts``, ``token_planes``,
``packing``) and chat data (``preferences``). ``queries`` has one runnable job for each.
"""
