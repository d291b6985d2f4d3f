"""Finds credentials in texts: by their form, and by how random their characters look.

Rules find assignments (``password = ...``), access key ids and long hexadecimal strings. Other
long strings are scored with two character Markov models, one of random strings and one of
ordinary identifiers, learned from labelled samples: where the log-likelihood ratio favours the
random model, the string is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order that ties are listed.
KINDS = ("assign", "access", "hex", "random")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    rb"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")


def _table(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"
#: Letters and digits that touch.
CHANGE = re.compile(rb"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
HEX = _table(b"0123456789abcdef")
#: Characters of the strings that the models judge.
STRING = _table(LETTERS + LETTERS.upper() + b"0123456789+/_=-")


def long_runs(raw: np.ndarray, table: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of each longest run of at least ``least`` bytes that are in ``table``."""
    breaks = np.concatenate([[-1], np.flatnonzero(~table[raw]), [len(raw)]])
    found = np.flatnonzero(np.diff(breaks) > least)
    return [(int(breaks[i]) + 1, int(breaks[i + 1])) for i in found]


@dataclass
class RandomnessModel:
    """``ratio[a, b]``: log-likelihood ratio, random to ordinary, of byte b after byte a."""

    ratio: np.ndarray
    threshold: float

    @staticmethod
    def _pairs(strings: list[bytes]) -> np.ndarray:
        counts = np.zeros((256, 256))
        for s in strings:
            codes = np.frombuffer(b" " + s, np.uint8)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        smooth = counts + 0.1 * STRING[None, :]
        return np.log(np.maximum(smooth / smooth.sum(1, keepdims=True), 1e-9))

    @classmethod
    def fit(cls, secret: list[bytes], ordinary: list[bytes], false_alarms: float = 1e-4,
            missed: float = 0.01, least_seen: int = 1000) -> RandomnessModel:
        """Learns from samples of both kinds. A string counts as random if its ratio exceeds even
        odds, that of all but ``false_alarms`` of the ordinary samples, and that of ``missed`` of the
        secret ones: samples never hold every kind of identifier. Every fourth sample is kept for
        this and not learned from.

        Digits and signs that the ordinary samples hold fewer than ``least_seen`` times, as in plain
        prose, say nothing about identifiers and count for neither side.
        """
        kept = [[s for i, s in enumerate(x) if i % 4] for x in (secret, ordinary)]
        model = cls(cls._pairs(kept[0]) - cls._pairs(kept[1]), 0.0)
        seen = np.bincount(np.frombuffer(b"".join(ordinary), np.uint8), minlength=256)
        rare = (seen < least_seen) & STRING & ~_table(LETTERS + LETTERS.upper())
        model.ratio[rare] = model.ratio[:, rare] = 0
        if not secret or not ordinary:
            model.threshold = float("inf")
            return model
        scores = [[model.score(s) for s in strings[::4]] for strings in (ordinary, secret)]
        model.threshold = max(0.0, float(np.quantile(scores[0], 1 - false_alarms)),
                              float(np.quantile(scores[1], missed)))
        return model

    def score(self, string: bytes) -> float:
        """Mean log-likelihood ratio for each character."""
        codes = np.frombuffer(b" " + string, np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean())


def rule_spans(data: bytes, raw: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, kind) in bytes of what the rules find, each kind leftmost and apart."""
    lower = data.lower()
    spans = []
    if any(k in lower for k in KEYWORDS):
        spans += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(data)
                  if m.end(2) - m.start(2) >= 12]
    if b"AKIA" in data:
        spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(data)
                  if m.end() - m.start() >= 18]
    return spans + [(a, b, 2) for a, b in long_runs(raw, HEX, 16)]


def spans(text: str | None, model: RandomnessModel | None, least: int = 20) -> list[dict]:
    """``kind``, ``start``, ``stop`` of every finding, in code points, by place and then kind.

    The model judges strings of ``least`` or more characters that have letters and digits and
    touch nothing that a rule found.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8)
    found = rule_spans(data, raw)
    if model is not None:
        for a, b in long_runs(raw, STRING, least):
            string = data[a:b]
            if (not any(s < b and a < e for s, e, _ in found) and any(c in string for c in DIGITS)
                    and model.score(string) > model.threshold):
                found.append((a, b, 3))
    if found and not data.isascii():
        place = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        found = [(int(place[a]), int(place[b]), k) for a, b, k in found]
    return [{"kind": KINDS[k], "start": a, "stop": b} for a, b, k in
            sorted(found, key=lambda x: (x[0], x[2]))]


def samples(text: str) -> list[tuple[bytes, bool]]:
    """Strings of 12 or more characters to learn from, and whether each is a secret.

    Secrets are the values that the rules find, without the keyword of an assignment. Ordinary are
    the other strings in which letters and digits touch twice at most: identifiers and addresses set
    their numbers apart, random strings mix them.
    """
    data = text.encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8)
    found = rule_spans(data, raw)
    out = []
    for a, b, kind in found:
        value = ASSIGN.match(data, a)[2] if kind == 0 else data[a:b]
        out.append((value, True))
    return out + [(data[a:b], False) for a, b in long_runs(raw, STRING, 12)
                  if not any(s < b and a < e for s, e, _ in found)
                  and len(CHANGE.findall(data[a:b])) <= 2]


def labelled_strings(texts: DataFrame, text: str = "text", max_texts: int = 20_000) -> DataFrame:
    """``value`` (binary) and ``secret`` of the samples in about ``max_texts`` texts, which are drawn
    by a hash of the text."""
    rows = texts.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    share = max_texts / max(max_texts, rows.count())

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([x for t in batch.text for x in samples(t)],
                               columns=["value", "secret"])

    return (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
            .mapInPandas(label, "value binary, secret boolean"))


def train(strings: DataFrame, max_samples: int = 100_000) -> RandomnessModel:
    """Fits the models on about ``max_samples`` distinct samples of each kind, ``value`` and
    ``secret``, drawn by their hashes."""
    kinds = []
    for secret in (True, False):
        some = (strings.where(F.col("secret") == secret).select("value").distinct()
                .orderBy(F.xxhash64("value"), "value").limit(max_samples).collect())
        kinds.append([bytes(r.value) for r in some])
    return RandomnessModel.fit(*kinds)


def find_secrets(text: Column, model: RandomnessModel | None = None) -> Column:
    """Array of ``kind``, ``start``, ``stop`` (code points, end exclusive) for each whole text.

    A null or empty text has none. Without a model only the rules apply.
    """
    @F.pandas_udf("array<struct<kind:string,start:bigint,stop:bigint>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([spans(t, model) for t in texts], dtype=object)
    return find(text)
