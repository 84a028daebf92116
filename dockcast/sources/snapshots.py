"""Landed feed documents: usability check and flattening into station records.

A document is usable when it is valid JSON whose top level is an object with key
``network`` holding an object with key ``stations`` holding an array (possibly
empty). Parsing uses Spark's VARIANT type, which keeps each record's JSON kinds for
later checks; of a repeated key the last value counts.

Scale note: payloads are never shuffled. Redelivered copies of a document are
identical, so parsing and flattening run on every copy as a narrow stage, and
only lean per-record rows are de-duplicated later.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import schemas

RECORDS = "records"


FILE_COLUMNS = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def empty_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The empty files of a folder, which DataFrame readers pass over although they are deliveries.

    The reader lists them all the same: they are the listed files that give no row. Nothing is
    read of the files, and only the empty ones are looked at one by one.
    """
    files = spark.read.format("binaryFile").load(landing_dir).select("path")
    jvm = spark.sparkContext._jvm
    # all names in one call; they are encoded, so none holds a line break
    names = jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles()).split("\n")
    decoded = F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, "^([^:/]+):///", "$1:/").alias("path")  # as the reader's paths are written
    listed, found = spark.createDataFrame(pa.table({"name": [name for name in names if name]}, pa.schema({"name": pa.string()}))), []
    for row in listed.select(path).join(files, "path", "left_anti").collect():
        file = jvm.org.apache.hadoop.fs.Path(row.path)
        status = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file)
        found.append((row.path, status.getModificationTime()))
    rows = spark.createDataFrame(found, "path STRING, modified BIGINT")
    return rows.select("path", F.timestamp_millis("modified").alias("modificationTime"), F.lit(0).cast("long").alias("length"), F.lit("").cast("binary").alias("content"))


def files_as_snapshots(files: DataFrame) -> DataFrame:
    """Snapshot rows of files with ``FILE_COLUMNS``, one whole document each.

    A name of the form ``<microseconds since 1970>_<delivery id>.json`` tells when a file was
    fetched and its delivery id. Files named otherwise get their modification time and a hash
    of their path. The network id is the document's own ``network.id``.
    """
    named = lambda group: F.nullif(F.regexp_extract("path", r"/(\d{1,18})_(\d{1,18})\.json$", group), F.lit("")).cast("long")
    payload = F.col("content").cast("string")
    return files.select(
        F.coalesce(named(2), F.xxhash64("path")).alias("snapshot_id"),
        F.coalesce(F.get_json_object(payload, "$.network.id"), F.lit("")).alias("network_id"),
        F.coalesce(F.timestamp_micros(named(1)), F.col("modificationTime"), F.timestamp_micros(F.lit(0))).alias("fetched_at"),
        F.col("path").alias("source_file"),
        payload.alias("payload"),
    )


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The documents of a folder of JSON files, as snapshot rows."""
    files = spark.read.format("binaryFile").load(landing_dir).select("path", "modificationTime", "length", "content")
    return files_as_snapshots(files.union(empty_files(spark, landing_dir)))


# The station array as JSON texts: numbers keep their written kind (0.0 stays a float).
RECORD_TEXTS_SCHEMA = "network STRUCT<stations: ARRAY<STRING>>"


def parse_documents(snapshots: DataFrame) -> DataFrame:
    """Every snapshot row (copies included) with ``status``, ``n_records`` and the record array.

    ``records`` holds the elements as VARIANT values for typed checks; ``record_texts``
    holds the same elements as JSON text, used wherever a record is kept raw.
    """
    # The parser ignores what follows a document. Put into an array before the payload's own
    # digest, a payload is one whole document only if the digest comes second.
    digest = F.sha2(F.col("payload").cast("binary"), 256)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == digest
    records = F.when(whole, F.try_variant_get(pair, "$[0].network.stations", "array<variant>"))
    texts = F.from_json(F.col("payload"), RECORD_TEXTS_SCHEMA).getField("network").getField("stations")
    return (
        snapshots.withColumn(RECORDS, records)
        .withColumn("record_texts", F.when(F.col(RECORDS).isNotNull(), texts))
        .withColumn("status", F.when(F.col(RECORDS).isNotNull(), F.lit("ok")).otherwise(F.lit("bad_document")))
        .withColumn("n_records", F.size(RECORDS).cast("int"))
        .withColumn("n_records", F.when(F.col(RECORDS).isNotNull(), F.col("n_records")))
    )


def snapshot_scan(snapshots: DataFrame) -> DataFrame:
    """One row per distinct delivery: its metadata, ``status`` and number of records."""
    return (
        parse_documents(snapshots)
        .select("snapshot_id", "network_id", "fetched_at", "source_file", "status", "n_records")
        .dropDuplicates(["snapshot_id"])
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per element of a usable document's station array, keeping its 0-based position."""
    return parsed.filter(F.col(RECORDS).isNotNull()).select(
        "snapshot_id",
        "fetched_at",
        "record_texts",
        F.posexplode(RECORDS).alias("position", "rec"),
    )


def record_text() -> F.Column:
    """The element as JSON text: its own text for objects and arrays, else the VARIANT's JSON."""
    text = F.element_at(F.col("record_texts"), F.col("position") + 1)
    structured = F.substring(text, 1, 1).isin("{", "[") & F.schema_of_variant(F.col("rec")).rlike("^(OBJECT|ARRAY)")
    return F.when(structured, text).otherwise(F.to_json(F.col("rec")))


def snapshot_explode(snapshots: DataFrame) -> DataFrame:
    """Flattened records of distinct deliveries, each as JSON text."""
    return (
        explode_records(parse_documents(snapshots))
        .select("snapshot_id", "fetched_at", F.col("position").cast("int"), record_text().alias("record"))
        .dropDuplicates(["snapshot_id", "position"])
    )
