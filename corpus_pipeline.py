"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before it kept, written to Parquet in between:
documents that score as toxic go, then exact copies, then near copies; the rest is mixed
by source weights and packed into sequences of tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from slatally.llm.common import table
from slatally.llm.exact_dedup import drop_copies
from slatally.llm.mixing import mix
from slatally.llm.packing import pack_documents
from slatally.llm.simhash import drop_near_copies
from slatally.llm.toxicity import drop_toxic
from slatally.session import checkpoint_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the folder's labels, does not reject."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, in shuffled shards."""
    return mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources to target weights", source_mix),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder.

    What each stage keeps is written under ``spark.checkpoint.dir`` and removed when the next
    stage is written; the folder that the result is read from stays.
    """
    docs = table(spark, sf_dir, "documents")
    base = checkpoint_dir(spark)
    if base is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    written = None
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/corpus-{uuid.uuid4().hex}-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written is not None:
            _remove(spark, written)
        written = path
    return docs


def _remove(spark: SparkSession, written: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
