"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``source`` and any other columns) and a ``*_job(spark, base_dir)`` that applies
it to the whole table ``<base_dir>/documents.parquet``.
"""
