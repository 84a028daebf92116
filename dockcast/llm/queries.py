"""Jobs over a data folder: each applies one text operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import alignment, lattice, mixing, outliers, packing, secret_scan, sequence_packing, simhash, syncmers, token_files, toxicity, wordpiece
from dockcast.llm.tables import read_table

END_ID = 2
#: The fewest sequences need no other limit than tokens; the other two are what so many tokens can take.
SEQUENCE_ROOM = sequence_packing.Room(tokens=2048, documents=2048, attention=2048**2)
SHINGLE_WORDS, MOST_BITS = 4, 4
SHARDS = 24
MIXTURE_WEIGHTS = {
    "domain": {"note": 0.2, "article": 0.6, "book": 0.2},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1},
}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Syncmer fingerprints of every document and of an edited copy, with their likeness."""
    return syncmers.edit_fingerprints(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return wordpiece.token_counts(read_table(spark, data_dir, "documents"), wordpiece.read_pieces(tokenizer_file("piece_bpe_32k.model")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MOST_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all token ids to binary files, then reads back where each document lies."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        folder, index = token_files.write_tokens(read_table(spark, data_dir, "documents"), file.read(), END_ID)
    return token_files.read_tokens(folder, index)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    return toxicity.toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sampled SentencePiece segmentation of every document."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return lattice.sampled_pieces(read_table(spark, data_dir, "documents"), file.read())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return outliers.quality(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as spans."""
    return secret_scan.secrets(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document; equal texts stay together."""
    return packing.shards(read_table(spark, data_dir, "documents"), SHARDS)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in as few training sequences as possible."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return sequence_packing.packed_sequences(read_table(spark, data_dir, "documents"), file.read(), 0, SEQUENCE_ROOM)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as tokenizer, open(tokenizer_file("piece_bpe_32k.model"), "rb") as pieces:
        return alignment.token_alignment(read_table(spark, data_dir, "documents"), tokenizer.read(), pieces.read())


def text_form() -> Column:
    """The domain of a document: the table names none, so the length of its text stands in."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return F.when(length < 1_000, "note").when(length < 10_000, "article").otherwise("book")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a training mixture of set weights holds every document."""
    return mixing.mixture(read_table(spark, data_dir, "documents"), text_form(), MIXTURE_WEIGHTS)
