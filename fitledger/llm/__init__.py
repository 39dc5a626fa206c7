"""Corpus preparation for language models: deduplication, filtering, scoring, search and packing.

Each module holds one table operator that takes a DataFrame, and a ``run_*``
function of ``(spark, data_dir)`` that applies it to a whole table of the folder.
Text tables need an id and a text column; further columns are ignored unless a
function says that it returns them.  Intermediate tables go to the shared folder
that ``spark.checkpoint.dir`` names.
"""
