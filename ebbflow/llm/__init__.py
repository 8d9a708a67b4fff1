"""Operators for preparing text to train language models.

Nothing else in the library imports this package. Each module holds one
operator on a table of documents (``doc_id``, ``text`` and any other columns)
or conversations, and the job that runs it on an export folder.
"""
