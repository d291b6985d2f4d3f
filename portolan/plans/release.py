"""Arrival records for release, in which every traveller looks like some others.

Travellers are divided by country, state and age into groups of at least ``k``, and each record
shows what its group has in common instead of its own values. A group is cut in two as long as
some cut between neighbouring values leaves ``k`` on both sides; the most even cut is made.

Travellers with the same three values are counted once and never parted, so the work depends on how
many kinds there are. Groups with many kinds are cut by Spark, one cut each at a time; one with few
is finished in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.joins import bounded_broadcast
from portolan.storage import stored

SHOWN_BY_GROUP = ("immigrant_country", "destination_state", "age")
#: Kinds of travellers that one task divides by itself.
KINDS_AT_ONCE = 50_000


def best_cut(places: np.ndarray, n: np.ndarray, k: int) -> tuple[int, int] | None:
    """The most even cut of some kinds of travellers that leaves ``k`` on both sides, as a column
    and the last place below the cut; None if there is none.

    ``places`` has a row for each kind, with each value's place in the order of its column.
    """
    best, cut = k - 1, None
    for column in range(places.shape[1]):
        below = np.cumsum(np.bincount(places[:, column], weights=n))
        smaller = np.minimum(below, below[-1] - below)
        if smaller.max() > best:
            best, cut = smaller.max(), (column, int(smaller.argmax()))
    return cut


def divide(places: np.ndarray, n: np.ndarray, k: int) -> np.ndarray:
    """A group number for each kind, after all cuts that can be made."""
    group, todo, last = np.zeros(len(n), np.int64), [np.arange(len(n))], 0
    while todo:
        rows = todo.pop()
        if (cut := best_cut(places[rows], n[rows], k)) is None:
            group[rows], last = last, last + 1
            continue
        above = places[rows, cut[0]] > cut[1]
        todo += [rows[above], rows[~above]]
    return group


def _cut_large(kinds: DataFrame, k: int, at_once: int) -> DataFrame:
    """``kinds`` with ``part``, such that each part has at most ``at_once`` kinds or no cut left."""
    kinds, done = kinds.withColumn("part", F.lit("")), None
    while True:
        sizes = kinds.groupBy("part").agg(F.count("*").alias("kinds"))
        large = stored(sizes.where(F.col("kinds") > at_once).select("part"), "large_parts")
        if large.isEmpty():
            return kinds if done is None else done.unionByName(kinds)
        small = kinds.join(F.broadcast(large), "part", "left_anti")
        done = small if done is None else done.unionByName(small)
        kinds = kinds.join(F.broadcast(large), "part", "left_semi")
        values = kinds.select("part", "n", F.posexplode("places").alias("column", "place")).groupBy(
            "part", "column", "place").agg(F.sum("n").alias("n"))
        column = Window.partitionBy("part", "column")
        below = F.sum("n").over(column.orderBy("place"))
        smaller = values.withColumn("smaller", F.least(below, F.sum("n").over(column) - below))
        cuts = smaller.where(F.col("smaller") >= k).groupBy("part").agg(F.max_by(
            F.struct("column", "place"), F.struct("smaller", -F.col("column"), -F.col("place")))
            .alias("cut"))
        cut = kinds.join(F.broadcast(cuts), "part", "left")
        side = F.when(F.get("places", F.col("cut.column")) > F.col("cut.place"), "1").otherwise("0")
        whole = cut.where("cut is null").drop("cut")
        done = done.unionByName(whole)
        kinds = stored(cut.where("cut is not null").withColumn("part", F.concat("part", side))
                       .drop("cut"), "parts")


def anonymous_arrivals(fact: DataFrame, k: int = 10, at_once: int = KINDS_AT_ONCE) -> DataFrame:
    """One row for each arrival, with the ``countries``, ``states`` and ages (``age_from`` to
    ``age_to``) of its group of at least ``k``, and its own ``visa_type``, ``arrival_year`` and
    ``arrival_month``; no rows if there are fewer than ``k``.

    Unknown values come first in each column's order and are listed like others; where unknown ages
    belong to a group, ``age_from`` is null.
    """
    kinds = stored(fact.groupBy(*SHOWN_BY_GROUP).agg(F.count("*").alias("n")), "kinds")
    if (kinds.agg(F.sum("n")).first()[0] or 0) < k:
        kinds = kinds.limit(0)
    placed = kinds
    for c in SHOWN_BY_GROUP:
        # As many rows as there are countries, states or ages.
        order = kinds.select(F.col(c).alias("value")).distinct().withColumn(
            f"{c}_place", F.row_number().over(Window.orderBy("value")) - 1)
        placed = placed.join(F.broadcast(order), F.col(c).eqNullSafe(F.col("value"))).drop("value")
    placed = stored(placed.select(*SHOWN_BY_GROUP, "n", F.array(
        *[f"{c}_place" for c in SHOWN_BY_GROUP]).alias("places")), "placed_kinds")
    parts = _cut_large(placed, k, at_once)

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        groups = divide(np.stack(part.places), part.n.to_numpy(), k)
        return part[[*SHOWN_BY_GROUP, "part"]].assign(number=groups)

    kind = ", ".join(f"{c} {kinds.schema[c].dataType.simpleString()}" for c in SHOWN_BY_GROUP)
    grouped = stored(parts.groupBy("part").applyInPandas(finish, f"{kind}, part string, number long"),
                     "groups")

    def listed(c: str):
        return F.transform(F.sort_array(F.collect_set(F.struct(c))), lambda x: x[c])

    shown = grouped.groupBy("part", "number").agg(
        listed("immigrant_country").alias("countries"), listed("destination_state").alias("states"),
        F.when(F.count("age") == F.count("*"), F.min("age")).alias("age_from"),
        F.max("age").alias("age_to"))
    named = stored(grouped.join(shown, ["part", "number"]).select(
        *[F.col(c).alias(f"own_{c}") for c in SHOWN_BY_GROUP], *shown.columns[2:]), "shown")
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in SHOWN_BY_GROUP]
    return fact.join(bounded_broadcast(named), same[0] & same[1] & same[2]).select(
        "countries", "states", "age_from", "age_to", "visa_type", "arrival_year", "arrival_month")
