"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with the columns ``doc_id`` (integer) and ``text``. The
following rules apply to all of them; see each operator's docstring for specifics.

* Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
* Documents are processed whole. Each must fit in task memory, at roughly 50 bytes per character.
* Every row is counted, including duplicates. ``doc_id`` may be null and need not be unique.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. When passed through, they are unchanged unless an output column
  with the same name replaces them.

Nothing else in the library imports this package.
"""
