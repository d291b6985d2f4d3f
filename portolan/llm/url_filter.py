"""Allows or blocks web addresses by glob rules, all of them tried in one pass over each address.

All rules form one automaton. Each of its states, a place in some rule, is a bit; a step shifts the
bits of all rules at once and keeps those whose next character is the one read. Wildcards are
states that may stay. The bits take as many 64-bit words as the rules need, and rules that take
precedence come first, so that the lowest final bit left at the end names the rule that decides.

In a rule, ``*`` stands for any characters but ``/``, ``**`` for any characters, and ``?`` for one
character but ``/``. A rule must match the whole address.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Verdicts by site: the host with its subdomains, and how the path begins.
SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]
#: Words in a host by which its pages are junk, for addresses that no site rule decides.
JUNK_WORDS = ("adult", "bets", "casino", "cheap-pills", "porn", "poker", "spam", "viagra",
              "ads-", "adserver")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty
    for null and for text without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_glob(rule: str) -> str:
    """The glob for a host with all its subdomains and the beginning of a path (``net/es/``).
    It matches addresses that begin with a dot."""
    return f"*.{rule}**"


@dataclass
class GlobAutomaton:
    """All rules as bits: ``step[c]`` has the states that character c leads into, ``stay[c]``
    those that it may stay in, ``final`` each rule's last state."""

    characters: np.ndarray
    step: np.ndarray
    stay: np.ndarray
    start: np.ndarray
    final: np.ndarray
    last_states: np.ndarray

    @classmethod
    def build(cls, globs: Sequence[str]) -> GlobAutomaton:
        """An automaton for ``globs``, which take precedence in this order."""
        parts = [re.findall(r"\*\*+|[\s\S]", glob) for glob in globs]
        letters = sorted({ord(c) for part in parts for c in part if len(c) == 1 and c not in "*?"}
                         | {ord("/")})
        number = {chr(c): i for i, c in enumerate(letters)}
        other, slash = len(letters), number["/"]
        places = sum(1 + sum(p[0] != "*" for p in part) for part in parts)
        step = np.zeros((other + 1, places), bool)
        stay, start = step.copy(), np.zeros(places, bool)
        last, at = [], -1
        for part in parts:
            at += 1
            start[at] = True
            for token in part:
                if token[0] == "*":
                    stay[np.arange(other + 1) != (slash if token == "*" else -1), at] = True
                    continue
                at += 1
                if token == "?":
                    step[np.arange(other + 1) != slash, at] = True
                else:
                    step[number[token], at] = True
            last.append(at)
        final = np.zeros(places, bool)
        final[last] = True
        return cls(np.array(letters, np.uint32), *map(_words, (step, stay, start, final)),
                   np.array(last, np.int64))

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """For each text the number of the first rule that matches it, or -1."""
        codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
        length = np.array([len(c) for c in codes], np.int64)
        order = np.argsort(-length, kind="stable")
        begin = (np.cumsum(length) - length)[order]
        flat = np.concatenate([np.zeros(0, np.uint32), *codes])
        place = np.minimum(np.searchsorted(self.characters, flat), len(self.characters) - 1)
        flat = np.where(self.characters[place] == flat, place, len(self.characters))
        longest_first = length[order]
        active = np.repeat(self.start[None, :], len(texts), axis=0)
        left = len(texts)
        for at in range(int(length.max(initial=0))):
            while longest_first[left - 1] <= at:
                left -= 1
            now, read = active[:left], flat[begin[:left] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:left] = moved & self.step[read] | now & self.stay[read]
        done = active & self.final
        word = (done != 0).argmax(1) if done.shape[1] else np.zeros(len(done), np.int64)
        bits = done[np.arange(len(done)), word] if done.shape[1] else np.zeros(len(done), np.uint64)
        lowest = bits & (~bits + np.uint64(1))
        state = 64 * word + np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64)
        found = np.full(len(texts), -1, np.int64)
        found[order] = np.where(bits != 0, np.searchsorted(self.last_states, state), -1)
        return found


def _words(bits: np.ndarray) -> np.ndarray:
    """Packs the last axis into 64-bit words, the lowest bit first."""
    spare = -bits.shape[-1] % 64
    padded = np.concatenate([bits, np.zeros((*bits.shape[:-1], spare), bool)], axis=-1)
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8").astype(np.uint64)


def first_rule(address: Column, globs: Sequence[str]) -> Column:
    """Number of the first of ``globs`` that matches each address, -1 without one.

    A null address is taken for an empty one. Addresses may have any length; time grows with
    their characters and with the words that the rules fill.
    """
    automaton = GlobAutomaton.build(globs)

    @F.pandas_udf("int")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(automaton.first_matches([t or "" for t in texts]), dtype="int32")
    return search(address)


def judge(url: Column, site_rules: Sequence[tuple[str, str]] = SITE_RULES,
          junk_words: Sequence[str] = JUNK_WORDS) -> Column:
    """Struct of ``rule`` and ``verdict`` for each web address.

    Of the site rules that fit, the longest decides and is named. Without one ``rule`` is null,
    and the address is blocked if its host holds one of ``junk_words``, else allowed; this also
    holds for null and for text that is no web address.
    """
    ranked = sorted(site_rules, key=lambda r: -len(r[0]))
    globs = [site_glob(rule) for rule, _ in ranked]
    globs += [g for word in junk_words for g in (f"*{word}*", f"*{word}*/**")]
    number = first_rule(F.concat(F.lit("."), host(url), path(url)), globs)
    names = F.array(*[F.lit(r) for r, _ in ranked]).cast("array<string>")
    verdicts = F.array(*[F.lit(v) for _, v in ranked]).cast("array<string>")
    known = F.when((number >= 0) & (number < len(ranked)), number)
    return F.struct(F.get(names, known).alias("rule"), F.coalesce(
        F.get(verdicts, known), F.when(number >= 0, "block").otherwise("allow")).alias("verdict"))
