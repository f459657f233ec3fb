"""The corpus jobs over a folder of tables.

Each function takes a session and a folder that holds the tables ``documents``, ``pages``,
``labels`` and ``conversations`` as Parquet. Most return one row per document, page or piece. Jobs that need
token ids read a tokenizer file from the folder in environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    conversation_trie,
    fingerprints,
    language,
    licences,
    main_text,
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    source_divergence,
    text_likelihood,
    token_files,
)
from tillroll.llm.common import read_table

VOCABULARY = "word_bpe_49k.json"


def vocabulary_path() -> str:
    """The tokenizer file that the token jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.main_texts(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language.languages(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licences(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, the checksums of their ids, and their places in training sequences."""
    packed = packing.pack(read_table(spark, folder, "documents"), vocabulary_path())
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document to reach its source's target."""
    return mixing.mix(read_table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from ``labels``."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return quality_classifier.quality_scores(documents, labels)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum in token files that the job writes and reads back."""
    return token_files.token_places(read_table(spark, folder, "documents"), vocabulary_path())


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(read_table(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversation openings: who shares each one, and what sharing it saves."""
    return conversation_trie.trie_nodes(read_table(spark, folder, "conversations"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's wording is from the others of its language, and its own terms."""
    return source_divergence.divergence(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, by word frequencies and by a language model."""
    return text_likelihood.text_scores(read_table(spark, folder, "documents"))
