"""Finds licence statements in texts by an exact set-similarity join with templates.

A line states a licence if it holds at least a given share of a template's words, among them
those that name the licence. Words are
ordered by how many documents hold them, rarest first. If a line and a template share enough
words, one of the template's few rarest words must be among them, so lines and templates are
joined on those only; the number of words on either side, and of those that follow a shared
one, rule out most pairs before the exact count. Only DataFrame functions are used.

A statement that is wrapped over several lines crosses a line end. So the words around each line
end, as many as the template has on either side, are compared like a line.
"""

from __future__ import annotations

import string
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import join_checked, stored

#: Sentences by which texts state their licence: its label, the sentence, and the words that tell
#: it from other licences, which a statement must hold.
TEMPLATES = [
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "general"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License",
     "general"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License",
     "noncommercial"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met", ""),
    ("mpl", "subject to the terms of the Mozilla Public License", "mozilla"),
]
#: Names that state a licence wherever their words stand side by side.
PHRASES = [("mit license", "mit"), ("apache license", "apache"),
           ("general public license", "gpl")]
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same without the line end.
WITHIN_LINES = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a text that are handled together around line ends.
PIECE_WORDS = 128


def lower(text: Column) -> Column:
    """The text with A-Z in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Words of a text in order: runs of digits, a-z (A-Z lower-cased) and non-ASCII
    characters."""
    return F.array_remove(F.split(lower(text), BETWEEN_WORDS), "")


def _literal(tokens) -> Column:
    return F.array(*[F.lit(t) for t in tokens]).cast("array<string>")


def phrase_places(tokens: Column, phrase: str) -> Column:
    """Numbers, from 0, of the words at which a phrase begins."""
    first, *rest = phrase.split()

    def here(i: Column) -> Column:
        found = F.get(tokens, i) == first
        for k, word in enumerate(rest, 1):
            found = found & (F.get(tokens, i + k) == word)
        return found

    every = F.when(F.size(tokens) > len(rest), F.sequence(F.lit(0), F.size(tokens) - 1))
    return F.coalesce(F.filter(every, lambda i: F.coalesce(here(i), F.lit(False))),
                      F.array().cast("array<int>"))


def line_ends(texts: DataFrame, reach: int) -> DataFrame:
    """``row``, ``line`` (from -1 down) and the words ``around`` each line end of ``text`` that has
    words on both sides: ``reach`` before it, empty ones where the text begins, and up to
    ``reach`` after it.

    The text is cut into pieces of some words first, each with ``reach`` words of its neighbours,
    so that the work for a line end does not grow with the text.
    """
    size = max(PIECE_WORDS, reach)
    spaced = F.regexp_replace(lower(F.col("text")), WITHIN_LINES, " ")
    spaced = F.regexp_replace(spaced, " ?(?:\n ?)++", "\n")
    pieces = texts.select("row", F.regexp_extract_all(
        spaced, F.lit(rf"(?:[^ \n]++[ \n]?+){{1,{size}}}+"), F.lit(0)).alias("pieces"))
    none = F.array().cast("array<string>")
    near = pieces.select("row", F.posexplode(F.arrays_zip(
        F.col("pieces").alias("own"), F.concat(F.array(F.lit("")), "pieces").alias("before"),
        F.concat(F.slice("pieces", 2, F.greatest(F.size("pieces"), F.lit(1))), F.array(F.lit("")))
        .alias("after"))).alias("piece", "p")).where("p.own is not null")
    marked = near.select(
        "row", "piece", F.coalesce(words(F.col("p.before")), none).alias("before"),
        F.array_remove(F.split("p.own", r" |(?<=\n)|(?=\n)"), "").alias("own"),
        F.coalesce(words(F.col("p.after")), none).alias("after"))
    ends = F.array_compact(F.transform("own", lambda w, i: F.when(w == "\n", i)))
    padded = F.concat(F.slice(F.concat(F.array_repeat(F.lit(""), reach), "before"), -reach, reach),
                      F.array_remove("own", "\n"), F.slice("after", 1, reach))
    return (marked.select("row", "piece", padded.alias("padded"), F.explode(
        F.transform(ends, lambda at, i: at - i)).alias("at"))
            .where((F.col("at") < F.size("padded") - reach)
                   & ((F.col("at") > 0) | (F.col("piece") > 0)))
            .select("row", (-1 - F.col("at") - F.col("piece").cast("long") * (size + 1)).alias("line"),
                    F.slice("padded", F.col("at") + 1, F.lit(2 * reach)).alias("around")))


def matching_lines(candidates: DataFrame, frequency: dict[str, int],
                   templates: list[tuple[str, int, int, list[str], list[str]]]) -> DataFrame:
    """The join: ``row``, ``line`` (from 0; line ends below), ``template``, ``label``, the
    ``shared`` words and ``containment``, their share of the template's.

    ``candidates`` has ``row`` and ``text``; each template its label, its length in words, the
    number of its words that must be met, its distinct words, and those that name the licence.
    """
    order = sorted(frequency, key=lambda t: (frequency[t], t))
    rank = {t: i for i, t in enumerate(order)}
    index = []
    for number, (label, length, need, tokens, names) in enumerate(templates):
        tokens = sorted(tokens, key=rank.get)
        index += [(t, number, label, length, len(tokens), need, len(tokens) - i, tokens, names)
                  for i, t in enumerate(tokens[:len(tokens) - need + 1])]
    prefixes = candidates.sparkSession.createDataFrame(
        index, "token string, template int, label string, length int, size int, need int, left int, "
               "tokens array<string>, names array<string>")
    lines = candidates.select("row", F.posexplode(F.split("text", "\n")).alias("line", "part"))
    reach = max((length for _, length, *_ in templates), default=1)
    lines = lines.select("row", F.col("line").cast("long").alias("line"), words(F.col("part")).alias("words"),
                         F.lit(None).cast("array<string>").alias("around"))
    ends = line_ends(candidates, reach).select("row", "line", F.col("around").alias("words"),
                                               "around")
    known = lines.union(ends).select(
        "row", "line", "around", F.array_intersect(_literal(order), "words").alias("known")
    ).where(F.size("known") >= min((need for _, _, need, *_ in templates), default=1))
    tokens = known.select("row", "line", "around", "known",
                          F.posexplode("known").alias("at", "token"))
    shared = F.array_intersect("known", "tokens")
    near = F.slice("around", F.lit(reach + 1) - F.col("length"), 2 * F.col("length"))
    return (tokens.join(F.broadcast(prefixes), "token")
            .where((F.size("known") >= F.col("need"))
                   & (F.least("left", F.size("known") - F.col("at")) >= F.col("need")))
            .withColumn("shared", F.when(F.col("around").isNull(), shared)
                        .otherwise(F.array_intersect(shared, near)))
            .where((F.size("shared") >= F.col("need"))
                   & (F.size(F.array_except("names", "shared")) == 0))
            .select("row", "line", "template", "label", "shared",
                    (F.size("shared") / F.col("size")).alias("containment")).distinct())


def most_specific(matches: DataFrame) -> DataFrame:
    """``row``, ``label`` and ``containment`` of matches that no other on their line outdoes.

    A match is outdone by one that shares all its words and more of them, or the same words but
    a larger part of its template: "CC BY-NC" also holds the words of "CC BY". There are at most
    as many matches on a line as templates.
    """
    lines = matches.groupBy("row", "line").agg(
        F.collect_list(F.struct("label", "shared", "containment")).alias("found"))

    def outdone(a: Column) -> Column:
        return F.exists("found", lambda b: (
            (F.size(F.array_except(a["shared"], b["shared"])) == 0)
            & ((F.size(b["shared"]) > F.size(a["shared"])) | (b["containment"] > a["containment"]))))

    return lines.select("row", F.inline(F.filter("found", lambda a: ~outdone(a)))).drop("shared")


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  templates: list[tuple[str, str, str]] = TEMPLATES,
                  phrases: list[tuple[str, str]] = PHRASES,
                  min_containment: float = 0.8) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``places`` (where each phrase begins:
    array of ``at``, ``label``), ``labels`` of the templates that some line, or the words around a
    line end, hold to at least ``min_containment``, naming words included (the most specific ones
    of each line), and ``containment``, the highest share reached.

    Case of A-Z and punctuation do not matter. Null texts count as empty; documents without a
    licence have empty arrays and containment 0; repeated rows each get their own row.
    """
    session = docs.sparkSession
    known = []
    for label, statement, naming in templates:
        tokens, names = session.range(1).select(words(F.lit(statement)), words(F.lit(naming))).first()
        length, tokens = len(tokens), list(dict.fromkeys(tokens))
        known.append((label, length, ceil(min_containment * len(tokens) - 1e-9), tokens, names))
    vocabulary = sorted({t for *_, tokens, _ in known for t in tokens})
    read = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    read = read.select("*", words(F.col("text")).alias("words"))
    read = read.select("*", F.array_intersect("words", _literal(vocabulary)).alias("known"))
    possible = F.lit(False)
    for *_, need, tokens, names in known:
        possible = possible | ((F.size(F.array_intersect("known", _literal(tokens))) >= need)
                               & (F.size(F.array_except(_literal(names), "known")) == 0))
    for phrase, _ in phrases:
        possible = possible | F.forall(_literal(phrase.split()),
                                       lambda t: F.array_contains("words", t))
    rows = stored(read.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.size("words").cast("long").alias("n_words"), "known",
        F.when(possible, F.col("text")).alias("text")), "licence-words")
    frequency = dict.fromkeys(vocabulary, 0) | {
        r.token: r.n for r in rows.select(F.explode("known").alias("token")).groupBy("token")
        .agg(F.count("*").alias("n")).collect()}
    candidates = rows.where("text is not null").select("row", "text")
    found = (most_specific(matching_lines(candidates, frequency, known)).groupBy("row")
             .agg(F.collect_set("label").alias("labels"), F.max("containment").alias("containment")))
    def labelled(phrase: str, label: str) -> Column:
        return F.transform(phrase_places(F.col("words"), phrase), lambda i: F.struct(
            i.cast("long").alias("at"), F.lit(label).alias("label")))

    spots = candidates.select("row", words(F.col("text")).alias("words")).select(
        "row", F.flatten(F.array(*[labelled(*p) for p in phrases])).alias("places"))
    results = stored(spots.join(found, "row", "left"), "licences")
    return join_checked(rows.select("row", "doc_id", "n_words"), results, "row").select(
        "doc_id", "n_words",
        F.coalesce("places", F.array().cast("array<struct<at:bigint,label:string>>"))
        .alias("places"),
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"))
