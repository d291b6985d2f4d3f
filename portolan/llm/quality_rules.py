"""Judges documents by rules, and by an isolation forest over the rules' statistics.

The forest splits a sample at random; documents that few splits set apart are anomalies. Which
path length is short enough to reject a document is calibrated on labelled ones.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import stored

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct",
          "n_upper")
COUNTS_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"


def rule_counts(text: str | None) -> tuple[int, ...]:
    """Counts over a whole text, in the order of ``COUNTS``.

    Words are runs without ASCII white space; ``word_chars`` their code points; ``n_symbols``
    markup-like characters; ``n_dup_lines`` lines with a word that repeat an earlier line;
    ``n_repeat_words`` words in three-word windows that stand there twice or more;
    ``n_distinct`` different words; ``n_upper`` ASCII capital letters. A null text counts as
    empty.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0, 0, sum(map(data.count, (bytes([c]) for c in SYMBOLS)))) + (0,) * 4
    lines = [x for x in data.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    seen, repeated = Counter(windows), 0
    if len(seen) < len(windows):
        twice = np.fromiter(map(seen.__getitem__, windows), np.int64, len(windows)) > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i:i + len(twice)] |= twice
        repeated = int(covered.sum())
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    spaces = int(kinds[[32, 9, 10, 11, 12, 13]].sum())
    return (len(words), len(data) - int(kinds[128:192].sum()) - spaces,
            int(kinds[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated,
            len(set(words)), int(kinds[65:91].sum()))


def counts(text: Column) -> Column:
    """Struct of ``COUNTS`` for each text."""
    @F.pandas_udf(COUNTS_TYPE)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rule_counts(t) for t in texts], columns=COUNTS, dtype="int64")
    return of(text)


def statistics(c: pd.DataFrame, typical: np.ndarray | None = None,
               prior_words: int = 100) -> np.ndarray:
    """The forest's features: word length and the shares of symbols, repeated words, repeats
    of single words and capitals.

    Given the ``typical`` row, values of short texts are drawn towards it, as if the text went
    on for ``prior_words`` typical words; else chance alone would make them anomalies.
    """
    words, chars = np.maximum(c.n_words, 1), np.maximum(c.word_chars, 1)
    values = np.column_stack([
        c.word_chars / words, c.n_symbols / chars, c.n_repeat_words / words,
        (1 - c.n_distinct / words) / np.log2(words + 2), c.n_upper / chars])
    if typical is None:
        return values
    weight = (words / (words + prior_words)).to_numpy()[:, None]
    return values * weight + typical * (1 - weight)


@dataclass
class IsolationForest:
    """Random binary trees; node i has children 2i+1 and 2i+2, and feature -1 at a leaf."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    usual: float

    @staticmethod
    def _rest(n: int) -> float:
        """Mean length of a search in a random tree of ``n`` rows, which a leaf stands for."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 200, size: int = 128,
            seed: int = 0) -> IsolationForest:
        rng, size = np.random.default_rng(seed), min(size, len(rows))
        depth = max(1, int(np.ceil(log2(max(2, size)))))
        shape = (trees, 2 ** (depth + 1) - 1)
        feature, split, path = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        for t in range(trees):
            open_nodes = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])]
            while open_nodes:
                node, level, part = open_nodes.pop()
                low, high = part.min(0), part.max(0)
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    path[t, node] = level + cls._rest(len(part))
                    continue
                f = rng.choice(varied)
                feature[t, node], split[t, node] = f, rng.uniform(low[f], high[f])
                left = part[:, f] <= split[t, node]
                open_nodes += [(2 * node + 1, level + 1, part[left]),
                               (2 * node + 2, level + 1, part[~left])]
        return cls(feature, split, path, max(cls._rest(size), 1.0))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: the shorter its mean path, the higher."""
        total, index = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                f = np.maximum(feature[node], 0)
                node = np.where(inner, 2 * node + 2 - (rows[index, f] <= split[node]), node)
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


@dataclass
class QualityModel:
    """A document is rejected if its anomaly score exceeds ``threshold``."""

    forest: IsolationForest | None
    typical: np.ndarray | None
    threshold: float


def train(labelled: DataFrame, max_rows: int = 50_000, max_loss: float = 0.005) -> QualityModel:
    """Fits forest and threshold on about ``max_rows`` rows of ``COUNTS`` and ``good``.

    Give it rows that pass the fixed rules. Equal rows are counted and drawn together, each as often
    as its share of the sample, so repeats neither crowd the sample nor fall out of it. The
    threshold is the one that best separates bad from good rows among those that reject at most
    ``max_loss`` of the good ones. Without good and bad rows nothing is rejected.
    """
    equal = stored(labelled.groupBy(*COUNTS, "good").agg(F.count("*").alias("n")), "labelled-rows")
    share = max_rows / max(max_rows, equal.agg(F.sum("n")).first()[0] or 0)
    chance = F.pmod(F.xxhash64(*COUNTS, "good"), F.lit(1_000_000)) / 1_000_000
    rows = (equal.withColumn("n", F.floor(F.col("n") * share + (chance if share < 1 else 0)))
            .where("n > 0").toPandas().sort_values([*COUNTS, "good"]))
    rows = rows.loc[rows.index.repeat(rows.n)]
    good = rows.good.to_numpy(bool)
    if good.all() or not good.any():
        return QualityModel(None, None, 1.0)
    typical = np.median(statistics(rows), axis=0)
    values = statistics(rows, typical)
    forest = IsolationForest.fit(values)
    scores = forest.scores(values)
    steps = np.unique(scores)
    lost = 1 - np.searchsorted(np.sort(scores[good]), steps, "right") / good.sum()
    caught = 1 - np.searchsorted(np.sort(scores[~good]), steps, "right") / (~good).sum()
    best = np.argmax(np.where(lost <= max_loss, caught - lost, -1))
    return QualityModel(forest, typical, float(steps[best]))


def anomaly(found: Column, model: QualityModel) -> Column:
    """Anomaly score (0 to 1) of each struct of ``COUNTS``; 0 without a forest."""
    @F.pandas_udf("double")
    def of(rows: pd.DataFrame) -> pd.Series:
        if model.forest is None or not len(rows):
            return pd.Series(np.zeros(len(rows)))
        return pd.Series(model.forest.scores(statistics(rows, model.typical)))
    return of(found)
