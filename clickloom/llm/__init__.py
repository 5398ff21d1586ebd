"""Prepare text corpora for language models: extract, filter, deduplicate, mask, mix and pack.

Operators that add columns overwrite input columns with the same name and preserve the rest.
Nothing else in the library depends on this package.
"""
