"""Mixes sources in target proportions, as fixed-length blocks of words in output shards.

Each source's documents form one stream of words, cut into blocks. For every output shard the
number of blocks from each source is drawn at random around its target share. The drawn slots
are numbered per source, and a pseudorandom permutation for each source and pass maps slot
numbers to block numbers, so a source is used up once before any of its blocks comes again.
Blocks and slots are then joined by source and block number. The same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.tables import join_checked, stored

BLOCK_WORDS = 128
SHARD_BLOCKS = 1024
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def word_count(text: Column) -> Column:
    """Number of words, runs without ASCII white space; null: 0."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: len((t or "").encode("utf-8", "surrogatepass").split()))
    return count(text)


def share_out(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5,
              max_repeats: float = 2.0) -> list[float]:
    """Target words for each source: ``share`` times all words, split by weight.

    A target stops at ``max_repeats`` times its source's size, and what it leaves is split again
    among the others by weight, until none is above.
    """
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    open_ones = [i for i, n in enumerate(sizes) if n > 0]
    while open_ones:
        weight = sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if left * weights[i] / weight > max_repeats * sizes[i]]
        for i in full or open_ones:
            targets[i] = (max_repeats * float(sizes[i]) if full
                          else left * weights[i] / weight)
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ones = [i for i in open_ones if i not in full]
    return targets


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_repeats: float = 2.0) -> pd.DataFrame:
    """One row for each source of ``sized`` (``source``, ``size``): ``number``, ``source``,
    ``source_size``, ``target``.

    Sources are ordered by name, null last, and take ``weights`` in turn, over and over. A mix
    has one target for each source, so this table is as small as the list of sources.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in rows]
    targets = share_out(sizes, [w for w, _ in zip(cycle(weights), rows)], share, max_repeats)
    return pd.DataFrame({"number": range(len(rows)),
                         "source": pd.Series([r.source for r in rows], dtype=object),
                         "source_size": sizes, "target": targets})


def source_numbers(spark: SparkSession, sources: pd.DataFrame) -> DataFrame:
    """``number`` and ``name`` of each source."""
    return spark.createDataFrame(
        [(int(n), None if s is None else str(s)) for n, s in zip(sources.number, sources.source)],
        "number long, name string")


def _starts(df: DataFrame, narrow: DataFrame, group: str, bucket: str, order: list,
            value: str) -> DataFrame:
    """Adds ``first``: the sum of ``value`` over all earlier rows of the group.

    Rows are summed within buckets and buckets within groups, so that no task sorts a group.
    ``narrow`` has the same groups, buckets and values as ``df``.
    """
    before = (Window.unboundedPreceding, -1)
    sums = stored(narrow.groupBy(group, bucket).agg(F.sum(value).alias("n")), "bucket-sums")
    sums = sums.select(group, bucket, F.coalesce(F.sum("n").over(
        Window.partitionBy(group).orderBy(bucket).rowsBetween(*before)), F.lit(0))
        .alias("bucket_first"))
    inner = F.coalesce(F.sum(value).over(
        Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*before)), F.lit(0))
    return (join_checked(df.withColumn("inner_first", inner), stored(sums, "bucket-starts"),
                         [group, bucket], "inner")
            .withColumn("first", F.col("bucket_first") + F.col("inner_first"))
            .drop("inner_first", "bucket_first", bucket))


MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                0x27D4EB2F165667C5, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX[4]
    return x ^ (x >> np.uint64(29))


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1, chosen by ``key``, sends each index.

    Each index has its own ``n`` and ``key``. A Feistel network permutes the next power of
    four; results outside go round again.
    """
    n = np.broadcast_to(n, index.shape).astype(np.uint64)
    key = _scrambled(np.broadcast_to(key, index.shape).astype(np.uint64) + MIX[0])
    bits = np.ceil(np.log2(np.maximum(n, 2).astype(float) + 1))
    half = np.ceil(bits / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in MIX:
            left, right = right, left ^ (_scrambled((right + k) * turn) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= n[todo]]
    return out.astype(np.int64)


def _draws(sources: pd.DataFrame, shards: int, slots: int, seed: int):
    """For each shard, multinomial counts of slots by source; sources without slots give no row.

    The whole part of each source's expected count is certain and the rest is drawn, which
    keeps every shard and the total near the targets.
    """
    total = sources.slots.sum()
    share = (sources.slots / total).to_numpy()
    numbers = sources.number.to_numpy()

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=2)
        def split(wanted: int) -> tuple[np.ndarray, np.ndarray]:
            sure = np.floor(wanted * share).astype(np.int64)
            return np.repeat(np.arange(len(sure)), sure), np.cumsum(wanted * share - sure)

        for batch in batches:
            for shard in batch.id:
                wanted = round(min(slots, total - shard * slots))
                sure, edges = split(wanted)
                at = np.random.default_rng([seed, shard]).random(wanted - len(sure)) * edges[-1]
                drawn = np.minimum(np.searchsorted(edges, at, side="right"), len(edges) - 1)
                picked, count = np.unique(np.concatenate([sure, drawn]), return_counts=True)
                yield pd.DataFrame({"number": numbers[picked], "shard": shard, "blocks": count,
                                    "at": np.cumsum(count) - count, "shard_blocks": wanted})
    return draw


def draw_slots(spark, sources: pd.DataFrame, block_words: int = BLOCK_WORDS,
               shard_blocks: int = SHARD_BLOCKS, max_repeats: int = 2,
               seed: int = 0) -> DataFrame:
    """Which block fills each slot: ``number`` (of the source), ``block``, ``shard``, ``slot``.

    A slot stays empty where its source has already been used ``max_repeats`` times.
    """
    sources = sources[sources.target > 0].copy()
    sources["blocks"] = -(-sources.source_size // block_words)
    sources["slots"] = sources.target / (sources.source_size / sources.blocks)
    blocks = dict(zip(sources.number, sources.blocks))
    shards = int(-(-sources.slots.sum() // shard_blocks))
    drawn = spark.range(shards).mapInPandas(
        _draws(sources, shards, shard_blocks, seed),
        "number long, shard long, blocks long, at long, shard_blocks long")
    width = int(shards ** 0.5) + 1
    drawn = stored(drawn.withColumn(
        "bucket", F.floor(F.col("shard") / width)), "draws")
    drawn = _starts(drawn, drawn, "number", "bucket", ["shard"], "blocks")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                r = batch[start:start + 1000]
                count = r.blocks.to_numpy()
                r = r.loc[r.index.repeat(count)]
                place = np.arange(len(r)) - np.repeat(np.cumsum(count) - count, count)
                n = r.number.map(blocks).to_numpy()
                turn, at = np.divmod(r["first"].to_numpy() + place, n)
                by_source = (r.number.to_numpy() * max_repeats + turn) * 2 + seed
                yield pd.DataFrame({
                    "number": r.number, "block": permuted(at, n, by_source), "shard": r.shard,
                    "slot": permuted(r["at"].to_numpy() + place, r.shard_blocks.to_numpy(),
                                     r.shard.to_numpy() * 2 + 1 + seed)})[turn < max_repeats]

    return drawn.select("number", "shard", "blocks", "at", "shard_blocks", "first").mapInPandas(
        fill, "number long, block long, shard long, slot long")


def _pieces(block_words: int):
    """Cuts a text that starts at word ``first`` of its source's stream at the blocks' ends."""
    @F.pandas_udf("array<struct<block:bigint,first_word:bigint,words:bigint,text:string>>")
    def cut(texts: pd.Series, firsts: pd.Series) -> pd.Series:
        out = []
        for text, first in zip(texts, firsts):
            raw = (text or "").encode("utf-8", "surrogatepass")
            space = SPACE[np.frombuffer(b" " + raw, np.uint8)]
            starts = np.flatnonzero(space[:-1] & ~space[1:])
            pieces, at, words = [], 0, len(starts)
            while at < words:
                block = (first + at) // block_words
                end = min(words, (block + 1) * block_words - first)
                part = raw[starts[at]:starts[end]] if end < words else raw[starts[at]:] + b"\n\n"
                pieces.append({"block": block, "first_word": at, "words": end - at,
                               "text": part.decode("utf-8", "surrogatepass")})
                at = end
            out.append(pieces)
        return pd.Series(out, dtype=object)
    return cut


def pack_blocks(docs: DataFrame, sizes: DataFrame, sources: pd.DataFrame,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of ``docs`` (``doc_id``, ``source``, ``text``): ``number``, ``block`` and
    ``parts``, an array of ``place``, ``doc_id``, ``first_word``, ``words``, ``text``.

    ``place`` is where the document begins in its source's stream, which names it even where
    doc_ids repeat. Only the last block of a source can be shorter than ``block_words``.
    """
    width = int(sizes.count() ** 0.5) + 1
    names = F.broadcast(source_numbers(docs.sparkSession, sources))

    def numbered(df: DataFrame) -> DataFrame:
        return df.join(names, df.source.eqNullSafe(names.name)).withColumn(
            "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(width))).drop("name", "source")

    placed = _starts(numbered(docs.withColumn("size", word_count(docs.text))), numbered(sizes),
                     "number", "bucket", ["doc_id", "size", F.xxhash64("text")], "size")
    return (placed.select("number", "doc_id", F.col("first").alias("place"),
                          F.inline(_pieces(block_words)("text", "first")))
            .groupBy("number", "block")
            .agg(F.sort_array(F.collect_list(F.struct("place", "doc_id", "first_word", "words",
                                                      "text"))).alias("parts")))


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words, of each document, stored."""
    return stored(docs.select("doc_id", "source", word_count(docs.text).alias("size")), "sizes")


def mix_sources(docs: DataFrame, sizes: DataFrame, sources: pd.DataFrame,
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
                max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """The mix: one row for each filled slot, with ``shard``, ``slot``, ``number``, ``block``,
    ``text`` and ``parts`` (see ``pack_blocks``).

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``sizes`` comes from ``word_sizes`` and
    ``sources`` from ``source_targets``. Texts that are null or have no words take no part;
    documents without a source form one of their own. Rows that repeat count as often as they
    stand there. No document is used more than ``max_repeats`` times. An empty table gives an
    empty mix.
    """
    blocks = pack_blocks(docs, sizes, sources, block_words)
    slots = draw_slots(docs.sparkSession, sources, block_words, shard_blocks, max_repeats, seed)
    return slots.join(blocks, ["number", "block"]).select(
        "shard", "slot", "number", "block",
        F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"), "parts")
