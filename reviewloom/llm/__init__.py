"""Prepare a text corpus for language-model training: filter, deduplicate, mix, pack and shard.

Operators take a DataFrame with `doc_id` and `text` and ignore or pass through its other columns.
A column added by an operator overwrites any input column of the same name. The rest of
the library does not depend on this subpackage.
"""
