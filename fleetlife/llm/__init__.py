"""Operators that turn a raw text corpus into training data for language models.

A documents table has a BIGINT ``doc_id`` and a ``text`` column. All operators follow these rules:

* Null text is treated as empty, and malformed UTF-8 as the replacement character.
* Texts are never truncated, regardless of length.
* Rows with the same id are duplicates of one document.
* Operators that add columns preserve every input row and overwrite columns of the same name.
* Operators that return one row per id drop rows with a null id.
* Empty input produces an empty result with the usual schema.
"""
