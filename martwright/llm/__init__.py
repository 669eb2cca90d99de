"""Prepare text corpora for training language models: filter, deduplicate, decontaminate and tokenize.

Operators read the `doc_id` and `text` columns unless documented otherwise. None assumes that `doc_id` is unique or
non-null. Added columns overwrite existing columns of the same name; all others are unchanged. Each task holds a few
megabytes of text in memory, or a single document if it is larger. Nothing else in the library imports this package.
"""
