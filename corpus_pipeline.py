"""From raw documents to encoded training text, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder of the
tables, and returns documents with the columns they came with; the last returns what training
reads. Stages are written as Parquet in between, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.chunk_encoding import encode_documents
from reviewlens.llm.common import stored, with_own_ids, without
from reviewlens.llm.exact import exact_duplicates
from reviewlens.llm.mixing import LEVELS, WEIGHTS, document_tree, mixture
from reviewlens.llm.near import near_duplicates
from reviewlens.llm.quality import GOOD, learned_score

# Tokens to keep when sources are mixed, as a share of those there are.
MIXED_SHARE = 0.9


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer accepts; null and blank texts go."""
    return docs.filter(learned_score(docs) >= GOOD)


def _chosen(docs: DataFrame, dropped: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without those whose own ids ``dropped`` lists. Documents that share an id are judged each by itself."""
    own = "_own"
    while own in docs.columns:
        own += "_"
    told_apart = with_own_ids(docs, "doc_id", "text", own)
    return without(told_apart, dropped(told_apart, own), own).select(*(f"`{name}`" for name in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, that with the largest id; rows without an id stay."""
    return _chosen(docs, lambda rows, own: exact_duplicates(rows, own).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; rows without an id stay."""
    return _chosen(docs, lambda rows, own: near_duplicates(rows, own).filter("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents chosen so that sources come near their target weights, each at most once."""
    return _chosen(docs, lambda rows, own: mixture(
        document_tree(rows.withColumn("doc_id", rows[own])), LEVELS, WEIGHTS, share=MIXED_SHARE, max_epochs=1.0)
        .filter("copies = 0").withColumnRenamed("doc_id", own))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the document table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
