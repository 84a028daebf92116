"""From raw documents to token ids: the stages that turn a document table into training data.

Each stage takes the documents that the one before it kept. Its result is written to the
shared folder and read back, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockcast.llm import lattice, mixing, secret_scan, simhash, toxicity
from dockcast.llm.queries import MIXTURE_WEIGHTS, MOST_BITS, SHINGLE_WORDS, text_form, tokenizer_file
from dockcast.llm.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that the model learnt from the folder's labels rejects."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, SHINGLE_WORDS, MOST_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets by a placeholder; every document stays."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents up to target weights, scarce sources more than once."""
    return mixing.mixed_documents(docs, text_form(), MIXTURE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples a segmentation into token ids for each document, and for each of its copies."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return lattice.sampled_pieces(docs, file.read(), vary_copies=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
