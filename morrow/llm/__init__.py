"""Preparing text corpora for training: filtering, deduplication, decontamination, scoring, mixing and sharding.

Operators take documents as a DataFrame with ``doc_id`` and ``text`` columns. Extra columns are allowed, but any that
shares its name with an output column is overwritten. The rest of the library does not depend on this package.
"""
