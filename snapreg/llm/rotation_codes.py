"""Near-duplicate embeddings through learned binary codes.

Iterative quantisation turns the principal directions of a sample so that the
signs of the coordinates lose as little as possible; the signs are a vector's
code.  Vectors of each length have a rotation of their own.  Two close vectors differ in few bits, so at least one of several short
chunks of their codes is nearly equal: every chunk is a Hamming table, joined on
(label, length, chunk).  A pair is taken from the first table that holds it, dropped
if the whole codes differ too much, and the rest is compared with the original
vectors in double precision.

How far two chunks and two codes may differ is measured on the sample, whose
links are also found by comparing all its vectors.  Codes are taken around the
mean, which keeps unrelated vectors apart also where all share a direction.  In
a loose group that holds most vectors, though, the mean is the group's centre and
close vectors point away from it in all directions.  If too many links would be
missed, codes are taken around zero instead: there the angle between two vectors
alone bounds the bits in which they differ.

Equal vectors are one row from the start, so a vector that a third of all rows
repeat costs one entry in each table and still counts with all its copies.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.operators.components import connected_components
from snapreg.workspace import checkpoint_root

MOST_TRAINING_VECTORS = 20_000  # a rotation is learned from about this many
BITS = 64
CHUNK_BITS = 8
PROBES = (0, 1)  # how many bits of a chunk may differ
LEAST_CODE_BITS = 20  # codes of a pair may always differ in so many bits
LEAST_FOUND = 0.97  # share of the sample's links that the tables must hold
ENOUGH_LINKS = 50_000  # the share is measured on about this many links
FEW_LINKS = 1_000  # a sample of a larger table with fewer links is topped up with made ones


@dataclass
class Search:
    """Look up chunks with up to ``chunk_bits`` different bits in the first ``tables`` tables; codes differ in up to ``code_bits``."""

    tables: int
    chunk_bits: int
    code_bits: int


def learn_rotation(vectors: np.ndarray, around_mean: bool = True, bits: int = BITS, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection) whose signs are the codes of unit vectors; at most as many bits as dimensions."""
    mean = vectors.mean(axis=0) * around_mean
    _, _, directions = np.linalg.svd(vectors - mean, full_matrices=False)
    directions = directions[:bits].T
    flat = (vectors - mean) @ directions
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(flat.shape[1],) * 2))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return mean, directions @ turn


def _packed(units: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The codes of unit vectors, a row of eight bytes each."""
    signs = (units - mean) @ projection >= 0
    padded = np.zeros((len(signs), BITS), np.uint8)
    padded[:, :signs.shape[1]] = signs
    return np.packbits(padded, axis=1, bitorder="little")


def plan_search(units: np.ndarray, labels: np.ndarray, mean: np.ndarray, projection: np.ndarray,
                least_cosine: float, whole: bool) -> tuple[Search, float]:
    """The cheapest search that finds LEAST_FOUND of the sample's links, counted by link and by vector, and the share that it finds.

    If none does, it is the most thorough one.  ``whole`` tells that the sample is the whole table, so that it lacks no links.
    """
    tables = -(-projection.shape[1] // CHUNK_BITS)
    packed = _packed(units, mean, projection)
    by_link, by_vector = np.zeros((2, CHUNK_BITS + 1, BITS + 1))  # links by bits in the closest chunk and in the code

    def count(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> None:
        differ = np.bitwise_count(x ^ y)[:, :tables]
        at = differ.min(axis=1), differ.sum(axis=1, dtype=np.int64)
        np.add.at(by_link, at, 1)
        np.add.at(by_vector, at, share)

    r = np.random.default_rng(0)
    order = r.permutation(len(units))
    for k in range(0, len(order), 200):
        some = order[k:k + 200]
        near = (units[some] @ units.T >= least_cosine) & (labels[some, None] == labels)
        near[np.arange(len(some)), some] = False
        a, b = np.nonzero(near)
        count(packed[some[a]], packed[b], 1 / near.sum(axis=1)[a])
        if k >= 1_000 and by_link.sum() >= ENOUGH_LINKS:
            break
    if not whole and by_link.sum() < FEW_LINKS:
        # Turn vectors towards others, by angles between none and the widest that links.
        x, towards = units[order[:FEW_LINKS]], units[np.roll(order, 1)[:FEW_LINKS]]
        aside = towards - (x * towards).sum(axis=1, keepdims=True) * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        cosine = r.uniform(least_cosine, 1, (len(x), 1))
        count(packed[order[:FEW_LINKS]], _packed(cosine * x + np.sqrt(1 - cosine**2) * aside, mean, projection), np.ones(len(x)))
    found = np.minimum(*(n.sum(axis=1).cumsum() / max(n.sum(), 1e-12) for n in (by_link, by_vector)))
    if not by_link.any():
        return Search(tables, 0, LEAST_CODE_BITS), 1.0
    chunk_bits = next((bits for bits in PROBES if found[bits] >= LEAST_FOUND), PROBES[-1])
    widest = int(np.flatnonzero(by_link.sum(axis=0))[-1])
    return Search(tables, chunk_bits, max(LEAST_CODE_BITS, widest)), float(found[chunk_bits])


def _units(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of length one, in double precision."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codes(vectors: DataFrame, models: dict[int, tuple[np.ndarray, np.ndarray, Search]]) -> DataFrame:
    """The 64-bit ``code`` and the search of each row of (node, label, embedding) whose length has a model."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("embedding")).to_numpy()
            for length in np.unique(lengths).tolist():
                if length in models:
                    mean, projection, search = models[length]
                    some = batch.filter(pa.array(lengths == length))
                    code = _packed(_units(some.column("embedding")), mean, projection).view("<i8").ravel()
                    same = [pa.array(np.full(len(code), n, np.int32))
                            for n in (length, search.tables, search.chunk_bits, search.code_bits)]
                    yield pa.RecordBatch.from_arrays([some.column("node"), some.column("label"), pa.array(code), *same], names)

    names = ["node", "label", "code", "length", "tables", "chunk_bits", "code_bits"]
    return vectors.select("node", "label", "embedding").mapInArrow(
        encode, "node long, label string, code long, length int, tables int, chunk_bits int, code_bits int")


def near_pairs(coded: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes with one label and length that their search finds, each pair once."""
    tables = range(BITS // CHUNK_BITS)

    def chunk(code: str, table: int):
        return F.shiftrightunsigned(code, table * CHUNK_BITS).bitwiseAND(F.lit((1 << CHUNK_BITS) - 1))

    entries = coded.select("*", F.explode(F.slice(F.array(*[
        F.struct(F.lit(t).alias("table"), chunk("code", t).alias("chunk")) for t in tables]), 1, F.col("tables"))).alias("e"))
    entries = entries.select("node", "label", "length", "code", "chunk_bits", "code_bits", "e.*")
    changes = F.coalesce(*[F.when(F.col("chunk_bits") == bits, F.lit([
        c for c in range(1 << CHUNK_BITS) if c.bit_count() <= bits])) for bits in PROBES])
    probes = entries.withColumn("change", F.explode(changes)).withColumn("chunk", F.col("chunk").bitwiseXOR(F.col("change")))
    a, b = probes.alias("a"), entries.drop("chunk_bits", "code_bits").alias("b")
    differ = F.col("a.code").bitwiseXOR(F.col("b.code"))
    earlier = functools.reduce(operator.or_, [
        (F.col("a.table") > t) & (F.bit_count(differ.bitwiseAND(F.lit(_signed(((1 << CHUNK_BITS) - 1) << t * CHUNK_BITS))))
                                  <= F.col("a.chunk_bits")) for t in tables])
    return a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.length") == F.col("b.length"))
                  & (F.col("a.table") == F.col("b.table")) & (F.col("a.chunk") == F.col("b.chunk"))
                  & (F.col("a.node") < F.col("b.node")) & (F.bit_count(differ) <= F.col("a.code_bits")) & ~earlier).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their labels and lengths are equal and their cosine is at
    least ``least_cosine``.  Rows with a null label, and vectors that are null,
    empty, zero or hold a null or non-finite number, link with nothing.  Rows
    that repeat an id count like different vectors.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("embedding"))
    sound = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = rows.withColumn("same", F.when(sound, F.xxhash64("label", "embedding"))).checkpoint()
    distinct = rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("members"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).checkpoint()
    models = {}
    for length, count in distinct.groupBy(F.size("embedding")).count().where("count > 1").collect():
        share = min(1.0, MOST_TRAINING_VECTORS / count)
        sample = distinct.where((F.size("embedding") == length) & (
            F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < int(share * (1 << 20)))).select("label", "embedding").toArrow()
        if len(sample):
            units = _units(sample["embedding"].combine_chunks())
            labels = np.unique(sample["label"].to_numpy(), return_inverse=True)[1]
            best = 0.0
            for around_mean in (True, False):
                turned = learn_rotation(units, around_mean)
                search, found = plan_search(units, labels, *turned, least_cosine, share == 1)
                if found > best:
                    models[length], best = (*turned, search), found
                if found >= LEAST_FOUND:
                    break
    pairs = near_pairs(codes(distinct, models))

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.zeros(len(a))
        lengths = a.map(len).to_numpy()
        for length in np.unique(lengths):
            x, y = (np.stack(s[lengths == length].to_numpy()) for s in (a, b))
            out[lengths == length] = (x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
        return pd.Series(out)

    def side(name: str) -> DataFrame:
        return distinct.select(F.col("node").alias(name), F.col("embedding").alias(f"vector_{name}"),
                               F.col("members").alias(f"members_{name}"))

    links = pairs.join(side("a"), "a").join(side("b"), "b")
    links = links.where(cosine("vector_a", "vector_b") >= least_cosine).select("a", "b", "members_a", "members_b")
    links = links.checkpoint()
    counts = links.select(F.col("a").alias("node"), F.col("members_b").alias("n")).unionByName(
        links.select(F.col("b").alias("node"), F.col("members_a").alias("n"))).groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    known = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "same", (F.coalesce("n", F.lit(0)) + F.col("members") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    out = rows.select("vec_id", "same").join(known, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings that are near duplicates within their label."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
