"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents, pages or vectors,
as functions from DataFrame to DataFrame, and a ``*_job(spark, root)`` that
applies it to the stored tables under ``root``.
"""
