"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and ``run`` stores them in
between, so that a stage can be repeated from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import mixing, near_duplicates, packing, quality_classifier, quality_rules
from tillroll.llm.common import read_table, stored
from tillroll.llm.queries import vocabulary_path


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts.

    It learns from all labelled documents, also those that the rules have dropped.
    """
    documents, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    return quality_classifier.keep_good(docs, labels, documents)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks."""
    return mixing.take_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into training sequences."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_by_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences, piece by piece, of the documents in ``sf_dir`` that all stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
