"""Prepare text corpora for language model training: filter, deduplicate, scrub, mix, pack and encode.

The rest of the library does not depend on this package. Its operators expect documents with ``doc_id`` and
``text`` columns. Operators that add columns overwrite any with the same name and preserve all others.
"""
