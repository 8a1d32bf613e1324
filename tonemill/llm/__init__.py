"""Operators that prepare a text corpus for training language models.

Unless stated otherwise, operators take a DataFrame of documents with an integer ``doc_id`` and a
string ``text``. Null text is treated as empty. Other columns may have any name, but are overwritten
if they share a name with an output column. No code outside this package depends on it.
"""
