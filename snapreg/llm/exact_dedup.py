"""Exact duplicates of new documents against immutable snapshots of earlier ones.

A snapshot is one row per distinct text (its digest and first document) and
never changes, so static filters describe it and are stored with it: one small
binary fuse filter per bucket of digests.  A new batch is first grouped by digest on its own.  Each
group is then screened by its bucket's filter; most new texts stop there.  The
rest look up the snapshot's exact bucket, and the two texts are compared byte
by byte.  Groups are aggregates of digests, so a text that a third of all rows
repeat costs one row per task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.llm import fuse_filter
from snapreg.workspace import checkpoint_root, work_dir

KEYS_PER_FILTER = 200_000


def normal_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _key(digest: str) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def group_batch(digests: DataFrame) -> DataFrame:
    """One row per distinct text of a batch: text_sha256, first_id, members."""
    return digests.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("members"))


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """The snapshot's static filters, one row per bucket of digests; a bucket holds about KEYS_PER_FILTER keys."""
    def make(rows: pd.DataFrame) -> pd.DataFrame:
        f = fuse_filter.build(rows["key"].to_numpy())
        return pd.DataFrame([(rows["bucket"].iloc[0], f.seed, f.segment, f.segments, f.bytes.tobytes())])

    keys = snapshot.select(_key("text_sha256").alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    return keys.groupBy("bucket").applyInPandas(make, "bucket long, seed int, segment int, segments int, bytes binary")


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The groups whose text may be in the snapshot."""
    def pick(new: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if known.empty or new.empty:
            return new.iloc[:0].drop(columns=["key", "bucket"])
        row = known.iloc[0]
        f = fuse_filter.FuseFilter(int(row["seed"]), int(row["segment"]), int(row["segments"]),
                                   fuse_filter.np.frombuffer(row["bytes"], "u1"))
        return new[f.find(new["key"].to_numpy())].drop(columns=["key", "bucket"])

    keyed = groups.withColumn("key", _key("text_sha256")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(pick, groups.schema)


def store_snapshot(groups: DataFrame, folder: str) -> None:
    """Keep a snapshot's groups and their filters under ``folder``; neither changes again."""
    groups.write.parquet(f"{folder}/groups")
    stored = groups.sparkSession.read.parquet(f"{folder}/groups")
    buckets = stored.count() // KEYS_PER_FILTER + 1
    snapshot_filters(stored, buckets).withColumn("buckets", F.lit(buckets)).write.parquet(f"{folder}/filters")


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Of pairs (text_sha256, first_id, known_id), those whose two texts are equal byte by byte.

    Where no row of one side has an id, there is no text to fetch, and the digest decides.
    """
    sides = pairs.select("text_sha256", F.explode(F.array("first_id", "known_id")).alias("doc_id"))
    texts = sides.join(docs, "doc_id").where(F.sha2(normal_text(F.col("text")), 256) == F.col("text_sha256"))
    texts = texts.groupBy("text_sha256").agg(
        F.min(normal_text(F.col("text"))).alias("a"), F.max(normal_text(F.col("text"))).alias("b"))
    return pairs.join(texts.where("a != b").select("text_sha256"), "text_sha256", "left_anti")


def known_texts(batch: DataFrame, folder: str, docs: DataFrame) -> DataFrame:
    """text_sha256, known_id, known_members of the batch's groups whose text the snapshot under ``folder`` holds.

    The filters screen the batch; what passes joins its exact bucket, and the
    texts of both first documents, read from ``docs``, are compared.
    """
    spark = batch.sparkSession
    filters = spark.read.parquet(f"{folder}/filters")
    first = filters.select("buckets").first()
    if first is None:  # an empty snapshot
        return batch.limit(0).select("text_sha256", F.col("first_id").alias("known_id"), F.col("members").alias("known_members"))
    known = spark.read.parquet(f"{folder}/groups").select(
        "text_sha256", F.col("first_id").alias("known_id"), F.col("members").alias("known_members"))
    maybe = screen(batch, filters.drop("buckets"), first["buckets"]).join(known, "text_sha256")
    return same_bytes(maybe, docs).select("text_sha256", "known_id", "known_members")


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    The lower half of the ids is stored as a snapshot, the upper half is a new
    batch against it.  Of equal texts the smallest id stays.  Rows that repeat
    an id with one text share its fate, and with different texts each row
    belongs to its own text's group; a row without an id counts as a member but
    never stays.  An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    digests = docs.select("doc_id", F.sha2(normal_text(F.col("text")), 256).alias("text_sha256")).checkpoint()
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    digests = digests.withColumn("new", F.coalesce(F.col("doc_id") > middle, F.lit(True)))
    folder = work_dir(spark, "exact_dedup", fresh=True)
    store_snapshot(group_batch(digests.where("not new")), folder)
    batch = group_batch(digests.where("new")).checkpoint()
    found = known_texts(batch, folder, docs).checkpoint()
    # A batch's group meets the snapshot's only through a pair that was screened and compared.
    batch = batch.join(found, "text_sha256", "left").select(
        "text_sha256", F.lit(True).alias("new"), F.coalesce("known_id", "first_id").alias("keep_id"),
        (F.col("members") + F.coalesce("known_members", F.lit(0))).alias("group_size"), F.when(F.col("known_members").isNotNull(), F.col("members")).alias("joined"))
    joined = batch.where("joined is not null").select("text_sha256", "joined")
    snapshot = spark.read.parquet(f"{folder}/groups").join(joined, "text_sha256", "left").select(
        "text_sha256", F.lit(False).alias("new"), F.col("first_id").alias("keep_id"), (F.col("members") + F.coalesce("joined", F.lit(0))).alias("group_size"))
    groups = snapshot.unionByName(batch.drop("joined"))
    return digests.join(groups, ["text_sha256", "new"]).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the first document with the same text up to white space."""
    return find_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""
