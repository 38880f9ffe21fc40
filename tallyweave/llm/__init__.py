"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and packing.

Operators take a DataFrame of documents and the names of its id and text columns. Operators that add columns preserve
all rows and all other columns, and overwrite any input column with the same name as an added one. Empty input
produces an empty result with the usual schema. Nothing else in the library imports this package.
"""
