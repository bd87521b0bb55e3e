"""Operators that clean, deduplicate, mix, score and pack a corpus of documents.

A document table has an integer ``doc_id``, its ``text`` and further columns.
Each module holds one operator with a general interface and, below it, the
``*_query(spark, folder)`` function that applies it to a stored table.
"""
