"""Preparation of large text corpora for language-model training.

Each module holds one operator over a ``documents`` or ``pages`` table and a
thin job ``(spark, folder) -> DataFrame`` that runs it on the whole table.
"""
