"""Prepare a raw document table for training: filter, deduplicate, redact and pack.

Each stage takes the documents that the stage before it kept, as (spark, docs,
data_dir), and returns the table that the next one reads.  All but the last
return the columns of ``documents``.  ``run`` writes every stage's result as
Parquet to the shared folder that ``spark.checkpoint.dir`` names and reads it
again, so a lost executor or a stopped run costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitledger.llm.near_duplicates import near_duplicates
from fitledger.llm.packing import pack_documents
from fitledger.llm.private_data import find_private_data, fit_private_data
from fitledger.llm.quality import QualityRules, fit_on_folder, score_quality
from fitledger.llm.repeated_lines import remove_repeated_lines
from fitledger.sources.sinks import new_run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    rules = QualityRules()
    score = _free_name(docs, "quality")
    scored = score_quality(docs, fit_on_folder(spark, data_dir, rules), score_col=score)
    return scored.where(F.col(score) >= rules.accepted).drop(score)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove later occurrences of passages of three or more lines, and documents of which nothing else is left."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.where("removed_lines = 0 OR text != ''").drop("removed_lines").withColumn("n_chars", _length(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Of rows that repeat both id and text one stays; rows without an id stay."""
    copy = _free_name(docs, "copy")
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    first = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    rows = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").withColumn(copy, first).where(F.col(copy) == 1)
    return rows.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    spans = _free_name(docs, "spans")
    found = find_private_data(docs, fit_private_data(docs), spans_col=spans, redact=True)
    return found.drop(spans).withColumn("n_chars", _length(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _free_name(docs: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as make it no column of ``docs``."""
    while name in docs.columns:
        name = "_" + name
    return name


def _length(docs: DataFrame):
    return F.length("text").cast(docs.schema["n_chars"].dataType)


STAGES = [
    ("quality", keep_good_texts),
    ("repeated_lines", drop_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("private_data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
