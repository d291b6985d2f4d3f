"""Finds benchmark passages in training texts, paraphrased or edited copies included.

Every pair of neighbouring words of a benchmark item is a possible seed. An alignment of M equal
words and E edits keeps at least M - E - 1 pairs whole, so a copy that reaches the least score has
a known number of the item's pairs. Some of them are then among the item's rarest, which serve as
seeds; how many documents hold each pair is counted over the whole corpus. A document that holds a
seed and enough other pairs close by is aligned with the item there (Smith-Waterman over words),
and the share of the item that the alignment covers is the score.

Texts are read twice and never exchanged; only counts and matches are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import join_checked, stored

SEED_WORDS = 2
MIN_SCORE = 0.5
#: Words, less edits, that a copy keeps at least. Shorter items match only as a whole: half of a short
#: question stands in ordinary text.
MIN_WORDS = 6
#: Benchmark items that one pass over the texts looks for; more items take more passes.
ITEMS_PER_PASS = 50_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that belong to words: a-z, digits, and all of other scripts; the rest become spaces.
TO_WORDS = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of a text; case of A-Z and punctuation do not count."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(TO_WORDS).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_hashes(words: np.ndarray, n: int = SEED_WORDS) -> np.ndarray:
    """A hash for each run of ``n`` words; a shorter text is one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        out *= MULTIPLIER
        out += words[i:len(words) - n + 1 + i]
    return out ^ (out >> np.uint64(31))


class Seeds:
    """Word pairs of benchmark items, for fast lookup in texts.

    ``grams`` are distinct and sorted; ``parts[k]`` has the number of the pair at each place of item
    k, of which a copy holds at least ``least[k]``. ``holders`` lists the items that each seed
    stands for: an item's seeds are so many of its rarest pairs, by ``counts``, that a copy cannot
    do without all of them.
    """

    BITS = 22

    def __init__(self, items: list[np.ndarray], min_score: float = MIN_SCORE,
                 counts: np.ndarray | None = None):
        self.items = items
        grams = [sequence_hashes(words) for words in items]
        self.grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]))
        self.parts = [np.searchsorted(self.grams, g) for g in grams]
        self.needed = [min(1.0, max(min_score, MIN_WORDS / max(len(words), 1))) for words in items]
        self.least = [max(1, ceil(needed * len(words) - 1e-9) - 1)
                      for needed, words in zip(self.needed, items)]
        counts = np.zeros(len(self.grams), np.int64) if counts is None else counts
        self.holders: dict[int, list[int]] = {}
        for k, (part, least) in enumerate(zip(self.parts, self.least)):
            rarest = part[np.argsort(counts[part], kind="stable")][:len(part) - least + 1]
            for seed in set(rarest.tolist()):
                self.holders.setdefault(seed, []).append(k)
        self.is_seed = np.zeros(len(self.grams), bool)
        self.is_seed[list(self.holders)] = True
        self.short = sorted({len(w) for w in items if 0 < len(w) < SEED_WORDS})
        self.maybe = np.zeros(1 << self.BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - self.BITS)] = True

    def found(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` where a pair of some item stands, and the pairs' numbers."""
        at, number = [], []
        for n in [*self.short, SEED_WORDS]:
            if len(words) < n or not len(self.grams):
                continue
            grams = sequence_hashes(words, n)
            near = np.flatnonzero(self.maybe[grams >> np.uint64(64 - self.BITS)])
            index = np.minimum(np.searchsorted(self.grams, grams[near]), len(self.grams) - 1)
            same = self.grams[index] == grams[near]
            at.append(near[same])
            number.append(index[same])
        if not at:
            return np.zeros(0, int), np.zeros(0, int)
        return np.concatenate(at), np.concatenate(number)


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of two word sequences, and where in ``words`` the best one ends.

    A match counts 1; a changed, missing or added word costs 1.
    """
    steps = np.arange(1, len(item) + 1)
    above, best, end = np.zeros(len(item) + 1, np.int64), 0, 0
    for k, word in enumerate(words):
        score = np.maximum(above[:-1] + np.where(item == word, 1, -1), above[1:] - 1)
        score = np.maximum(np.maximum.accumulate(np.maximum(score, 0) + steps) - steps, 0)
        above[1:] = score
        if (top := int(score.max())) > best:
            best, end = top, k + 1
    return best, end


def _near_copies(at: np.ndarray, number: np.ndarray, seeds: Seeds, item: int,
                 slack: int) -> list[int]:
    """Where copies of an item may begin: places, less those in the item, of its pairs that have
    enough others within ``slack``. ``number`` is sorted."""
    part, least = seeds.parts[item], seeds.least[item]
    low, high = np.searchsorted(number, part), np.searchsorted(number, part, "right")
    begins = np.sort(np.concatenate([at[a:b] - k for k, (a, b) in enumerate(
        zip(low.tolist(), high.tolist()))]))
    until = np.searchsorted(begins, begins + slack, "right")
    first = np.flatnonzero(until - np.arange(len(begins)) >= least)
    change = np.zeros(len(begins) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, until[first], -1)
    return np.unique(begins[np.cumsum(change[:-1]) > 0]).tolist()


def matches(words: np.ndarray, seeds: Seeds) -> Iterator[tuple[int, float, int]]:
    """(item, score, end word) of every item that may have a copy in a text; its best place only."""
    at, number = seeds.found(words)
    order = np.argsort(number, kind="stable")
    at, number = at[order], number[order]
    held = np.zeros(len(seeds.grams), bool)
    held[number] = True
    items = {k for seed in np.unique(number[seeds.is_seed[number]]).tolist()
             for k in seeds.holders[seed]}
    for item in sorted(items):
        if np.count_nonzero(held[seeds.parts[item]]) < seeds.least[item]:
            continue
        target = seeds.items[item]
        slack, best, end = int((1 - seeds.needed[item]) * len(target)) + 1, 0, 0
        diagonals, first = _near_copies(at, number, seeds, item, slack), None
        for k, d in enumerate(diagonals):
            first = d if first is None else first
            if k + 1 < len(diagonals) and diagonals[k + 1] - d <= slack:
                continue
            low, high = max(0, first - slack), d + len(target) + slack
            score, stop = align(target, words[low:high])
            if score > best:
                best, end = score, low + stop
            first = None
        if best:
            yield item, best / len(target), end


def _counts(docs: DataFrame, items: list[np.ndarray]) -> np.ndarray:
    """How many documents hold each word pair of some items."""
    seeds = Seeds(items)

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(seeds.found(word_hashes(t))[1]) for t in batch.text]
            seed, n = np.unique(np.concatenate(found) if found else np.zeros(0, int),
                                return_counts=True)
            yield pd.DataFrame({"seed": seed.astype(np.int64), "n": n})

    counts = np.zeros(len(seeds.grams), np.int64)
    for row in (docs.mapInPandas(held, "seed long, n long").groupBy("seed")
                .agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row.seed] = row.n
    return counts


def _search(seeds: Seeds, names: list, kind: str):
    """A function of texts that gives each one's matches."""
    @F.pandas_udf(kind)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": names[item], "score": score, "end_word": end}
                           for item, score, end in matches(word_hashes(t), seeds)
                           if score >= seeds.needed[item]] for t in texts], dtype=object)
    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                            text: str = "text", min_score: float = MIN_SCORE,
                            items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Returns ``doc_id``, ``item_id``, ``score`` (aligned matches less edits, divided by the
    item's words; at least ``min_score``) and ``end_word``, where the passage ends. Every copy
    that reaches ``min_score`` and keeps ``MIN_WORDS`` words is found, however many documents hold
    it; items of up to so many words must stand there whole. ``benchmark`` has ``item_id`` and
    ``text``; it is read in parts of ``items_per_pass`` items, each searched for before the next is
    read, so that what the driver and each executor hold stays bounded. Items and texts
    that are null or have no words match nothing; repeated rows each get their own matches.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(
        F.col("text").isNotNull())
    kind = (f"array<struct<item_id:{benchmark.schema['item_id'].dataType.simpleString()},"
            "score:double,end_word:bigint>>")
    def search(part: list[tuple]) -> DataFrame:
        names, items = [p[0] for p in part], [p[1] for p in part]
        seeds = Seeds(items, min_score, _counts(rows.select("text"), items) if items else None)
        return rows.select("doc_id", F.inline(_search(seeds, names, kind)("text")))

    part, out = [], None
    for item in benchmark.select("item_id", "text").toLocalIterator():
        if len(words := word_hashes(item.text)):
            if len(part) >= items_per_pass:
                found = stored(search(part), "passages")
                out, part = found if out is None else out.union(found), []
            part.append((item.item_id, words))
    last = search(part)
    return last if out is None else out.union(last)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; all columns stay."""
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    hits = stored(find_benchmark_passages(texts, benchmark, "text_hash", "text", min_score)
                  .select(F.col("doc_id").alias("leaked")).distinct(), "leaks")
    return join_checked(docs, hits, F.xxhash64(docs[text]) == hits.leaked, "left_anti")
