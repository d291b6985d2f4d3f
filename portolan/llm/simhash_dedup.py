"""Near-duplicate groups by SimHash fingerprints, found with a covering code.

Two fingerprints that differ in at most two of 64 bits differ in at most one bit of one of
their 32-bit halves. On each half, the codewords of the [31, 26] Hamming code, with the 32nd
bit as it is, serve as anchors. The code covers all words with radius 1: each half has a home
anchor at most one bit away, and any half within one bit of it lies within radius plus
threshold, two bits, of that anchor. So each distinct fingerprint is sent to its home and to
the up to 17 anchors within reach of each half, and is compared only with those that meet it
there. Links are then merged into groups by repeated contraction, all as tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import join_checked, packed, stored, unpacked

MAX_BITS = 2
#: Shingles whose bits are summed at once, which bounds the memory for a long text.
CHUNK = 100_000


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included, as a signed integer.

    A-Z are lower-cased; words are runs without ASCII white space. A bit is 1 if it is set in
    over half of the shingles' XXH64 hashes. A text with fewer words than a shingle is hashed
    as one shingle; one without words, or null, has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = tokens[start:min(start + CHUNK, n) + words - 1]
        shingles = zip(*[part[i:] for i in range(words)]) if len(part) >= words else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles),
                             np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int = 3, seed: int = 42) -> Column:
    """SimHash of each text, as a long."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words, seed) for t in texts], dtype="int64")
    return of(text)


def _flip(position: Column) -> Column:
    """The word with only this bit (from 1) set; position 0: none."""
    return F.shiftright(
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int")), 1)


def _syndrome(half: Column) -> Column:
    """Position, from 1, of the bit that separates a 31-bit word from its codeword; 0: none."""
    bits = []
    for j in range(5):
        mask = sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1)
        bits.append((F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << j))
    return sum(bits[1:], bits[0])


def home_anchor(half: Column) -> Column:
    """The anchor within the covering radius, one bit, of a 32-bit word."""
    return half.bitwiseXOR(_flip(_syndrome(half)))


def anchors_in_reach(half: Column) -> Column:
    """All anchors that are home to a 32-bit word at most one bit away from this one."""
    s = _syndrome(half)
    near = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(31)),
                 lambda a: (a < a.bitwiseXOR(s)) | ((s == 0) & (a == 0))),
        lambda a: half.bitwiseXOR(_flip(a)).bitwiseXOR(_flip(a.bitwiseXOR(s))))
    return F.concat(near, F.array(home_anchor(half).bitwiseXOR(F.lit(1 << 31))))


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``fp``) at most ``max_bits`` bits
    apart. A fingerprint has at most 2,080 such neighbours, however large the table is.

    Spark takes the anchors in reach for as few rows as the fingerprints that they are made from,
    so the join is told to shuffle them: broadcast, they would fill the driver."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the halves' anchors reach pairs of at most 3 differing bits")
    halves = distinct.select("fp", F.posexplode(F.array(
        F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)),
        F.shiftrightunsigned("fp", 32))).alias("part", "half"))
    homes = halves.select(F.col("fp").alias("a"), "part", home_anchor(F.col("half")).alias("at"))
    others = halves.select(F.col("fp").alias("b"), "part",
                           F.explode(anchors_in_reach(F.col("half"))).alias("at"))
    return (homes.join(others.hint("merge"), ["part", "at"])
            .where((F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a``, ``b``: ``node`` and its component's least ``root``.

    Alternates two contractions until nothing changes: every node links its larger neighbours,
    then itself and its smaller ones, to the least node it knows. The number of turns grows
    with the logarithm of the longest path. Each turn is written to the shared folder.
    """
    def contracted(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        else:
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = edges.join(least, "a")
        if larger:
            out = out.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m"))
        else:
            out = out.select(F.col("b").alias("a"), "m").union(least.select("a", "m"))
        return out.where(F.col("a") != F.col("m")).select("a", F.col("m").alias("b")).distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    edges, before = stored(links.select("a", "b"), "links"), None
    while (now := mark(edges)) != before:
        before = now
        edges = stored(contracted(contracted(edges, larger=True), larger=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _first_rows(docs: DataFrame, doc_id: str, text: str, words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp`` of each row, and ``first``, the same of the row that
    comes first in its group: by doc_id, null ones last, then by the text's hash."""
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"),
                                F.xxhash64(text).alias("text_hash"),
                                fingerprints(F.col(text), words).alias("fp")), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = stored(prints.groupBy("fp").agg(F.min(place).alias("first")), "distinct")
    roots = components(linked_fingerprints(distinct.select("fp"), max_bits))
    named = (distinct.join(roots, distinct.fp == roots.node, "left")
             .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = named.groupBy("root").agg(F.min("first").alias("first"))
    groups = stored(named.drop("first").join(least, "root").select("fp", "first"), "groups")
    return join_checked(prints, groups, "fp")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` (long) and ``component``, the smallest doc_id that links reach.

    Texts link when their fingerprints differ in at most ``max_bits`` bits; equal fingerprints
    are handled as one, so copies cost nothing more. Texts without words share fingerprint zero
    and are linked like any other. A null doc_id takes part and is named only where its group
    has no other; rows that repeat a doc_id each get the group of their own text.
    """
    return _first_rows(docs, doc_id, text, words, max_bits).select(
        "doc_id", "fp", F.col("first.doc_id").alias("component"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest id.

    Rows are told apart by id and text, so different texts stay though they share an id or have
    none. All columns stay as they are.
    """
    rows = _first_rows(docs, doc_id, text, words, max_bits)
    first = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
             & (F.col("text_hash") == F.col("first.text_hash")))
    keys = rows.groupBy(F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_hash")).agg(
        F.max(first).alias("stays"), F.count("*").alias("times"))
    keys = stored(keys.where(~F.col("stays") | (F.col("times") > 1)), "duplicate-rows")
    keyed = packed(docs, id=docs[doc_id], hash=F.xxhash64(docs[text]))
    same = keyed.id.eqNullSafe(keys.key_id) & (keyed.hash == keys.key_hash)
    out = unpacked(join_checked(keyed, keys, same, "left_anti"))
    repeated = keys.where("stays")
    if repeated.isEmpty():
        return out
    once = join_checked(keyed, repeated, same, "left_semi").dropDuplicates(["id", "hash"])
    return out.union(unpacked(once))
