"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks serves all languages: an n-gram is hashed to a few slots, and the AND of
their masks has a bit for each language whose filter holds it. A text's n-grams are counted per
language, each count is corrected for the filter's rate of false positives, and the largest
share decides. The filters are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import stored

ORDER = 4
PROBES = 3
UNKNOWN = "und"
#: Characters whose n-grams are held in memory at once.
CHUNK = 1 << 18
#: N-grams that a training task gathers before it counts them.
COUNTED_AT_ONCE = 1 << 21
#: Odd multipliers that mix the characters of an n-gram, and that derive the slots from it.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                0x27D4EB2F165667C5], np.uint64)
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the character n-grams of a text's lower-cased words, in chunks.

    Everything between words counts as one space, so digits and symbols do not matter.
    """
    letters = " " + " ".join(LETTERS.findall(text.lower())) + " "
    if letters == "  ":
        return
    for start in range(0, max(1, len(letters) - ORDER + 1), CHUNK):
        part = letters[start:start + CHUNK + ORDER - 1].ljust(ORDER)
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        n = len(codes) - ORDER + 1
        mixed = np.zeros(n, np.uint64)
        for i in range(ORDER):
            mixed += codes[i:i + n] * MIX[i]
        mixed ^= mixed >> np.uint64(29)
        yield mixed * MIX[0]


def _slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(grams * MIX[i + 1]) >> np.uint64(64 - bits) for i in range(PROBES)]


@dataclass
class LanguageFilters:
    """Bit i % 64 of ``masks[slot, i // 64]`` is set where the filter of ``languages[i]`` is set."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], spare: int = 10) -> LanguageFilters:
        """Filters of each language's n-grams, with ``spare`` slots for each n-gram."""
        languages = sorted(grams)
        most = max((len(g) for g in grams.values()), default=1)
        masks = np.zeros((1 << max(10, int(most * spare - 1).bit_length()),
                          max(1, -(-len(languages) // 64))), np.uint64)
        for i, name in enumerate(languages):
            for slots in _slots(grams[name], len(masks).bit_length() - 1):
                masks[slots, i // 64] |= np.uint64(1 << i % 64)
        return cls(languages, masks)

    def false_positives(self) -> np.ndarray:
        """For each language, the chance that a foreign n-gram passes its filter."""
        return np.array([np.mean(self._holds(self.masks, i)) ** PROBES
                         for i in range(len(self.languages))])

    @staticmethod
    def _holds(masks: np.ndarray, i: int) -> np.ndarray:
        return masks[:, i // 64] & np.uint64(1 << i % 64) != 0

    def shares(self, text: str, false_positives: np.ndarray) -> np.ndarray | None:
        """Corrected share of the text's n-grams in each language; None without letters."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            first, *rest = _slots(grams, len(self.masks).bit_length() - 1)
            found = self.masks[first]
            for slots in rest:
                found &= self.masks[slots]
            hits += [np.count_nonzero(self._holds(found, i)) for i in range(len(self.languages))]
            total += len(grams)
        if not total:
            return None
        return np.clip((hits / total - false_positives) / (1 - false_positives), 0, 1)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          max_texts: int = 20_000, max_grams: int = 50_000,
          least_share: float = 0.25) -> LanguageFilters:
    """Learns filters from rows that have both a text and a language.

    Fits on about ``max_texts`` rows of each language, so that rare ones are learned however many
    rows there are; they are drawn by a hash of the text so that reruns agree. A
    language's filter gets its ``max_grams`` most frequent n-grams, but none that is used over
    1 / ``least_share`` times as much in another language, since quotations carry those in.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build({})
    share = F.create_map(*[F.lit(x) for name, n in sizes.items()
                           for x in (name, max_texts / max(max_texts, n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40))

    def counted(name: str, parts: list[np.ndarray]) -> pd.DataFrame:
        grams, n = np.unique(np.concatenate(parts), return_counts=True)
        return pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang").text:
                parts, held = [], 0
                for grams in (g for t in texts for g in ngrams(t)):
                    parts.append(grams)
                    held += len(grams)
                    if held >= COUNTED_AT_ONCE:
                        yield counted(name, parts)
                        parts, held = [], 0
                if parts:
                    yield counted(name, parts)

    counts = (sample.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") > 1))
    by_lang = counts.groupBy("gram").agg(F.collect_list(F.struct("lang", "n")).alias("uses"))
    found = stored(by_lang.select("gram", F.explode("uses").alias("use"), "uses").select(
        "use.lang", "gram", "use.n", "uses"), "ngrams")
    totals = {r.lang: r.total for r in found.groupBy("lang").agg(
        F.sum("n").alias("total")).collect()}
    if not totals:
        return LanguageFilters.build({})
    rate = F.create_map(*[F.lit(x) for name, n in totals.items() for x in (name, 1.0 / n)])
    own = F.col("n") * rate[F.col("lang")]
    most = F.array_max(F.transform("uses", lambda u: u["n"] * rate[u["lang"]]))
    kept = found.where(own >= least_share * most)
    grams = {}
    for name in totals:
        top = (kept.where(F.col("lang") == name).select("gram", "n")
               .orderBy(F.desc("n"), "gram").limit(max_grams).toPandas())
        grams[name] = top.gram.to_numpy(np.int64).view(np.uint64)
    return LanguageFilters.build(grams)


def identify(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang`` and ``score`` for each whole text.

    ``score`` (0 to 1) is the share of the text's n-grams that belong to the language, the
    largest over all languages; on a tie the first language by name wins. A null text, one
    without letters, or filters without languages give ``und`` and 0.
    """
    shared = filters

    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chance = shared.false_positives()
        for texts in batches:
            rows = []
            for t in texts:
                shares = shared.shares(t, chance) if t and shared.languages else None
                best = None if shares is None else int(np.argmax(shares))
                rows.append((UNKNOWN, 0.0) if best is None
                            else (shared.languages[best], float(shares[best])))
            yield pd.DataFrame(rows, columns=["lang", "score"])
    return of(text)


def keep_known_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text",
                         min_score: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text is written in a learned language, all columns unchanged.

    Rows without letters, with a null text, or scoring below ``min_score`` go.
    """
    found = identify(F.col(text), filters)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= min_score))
