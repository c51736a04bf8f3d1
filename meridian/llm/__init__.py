"""Preparation of text corpora for training language models.

Each module holds one operator with its general interface and a query function
``(spark, tables_folder) -> DataFrame`` that applies it to a whole table.
"""
