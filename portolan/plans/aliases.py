"""Suggests which product-table name a state goes by whose own name matches none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.storage import stored


def _letters(name: Column) -> Column:
    """The letters of a name, each numbered by how often it has come, late ones of the alphabet
    first: they are the rarer ones."""
    letters = F.split(name, "")
    return F.sort_array(F.transform(letters, lambda c, i: F.concat(c, F.size(F.filter(
        F.slice(letters, 1, i + 1), lambda other: other == c)).cast("string"))), asc=False)


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of ``left`` and ``right`` (each with ``name``) whose edit distance is at most half
    the length of the longer name: all columns of both, and ``distance``.

    Such names share at least half of either's letters. So in any fixed order of letters the first
    half of one has a letter in common with the first half of the other, and only pairs that meet
    in such a letter are compared.
    """
    def first_half(df: DataFrame, side: str) -> DataFrame:
        keyed = df.select(F.struct(*df.columns).alias(side), F.col("name"))
        return keyed.select(side, F.explode(F.slice(
            _letters(F.col("name")), 1, F.floor(F.length("name") / 2).cast("int") + 1))
            .alias("letter"))

    pairs = (first_half(left, "l").join(first_half(right, "r"), "letter").select("l", "r").distinct()
             .withColumn("distance", F.levenshtein("l.name", "r.name")))
    return pairs.where(2 * F.col("distance") <= F.greatest(F.length("l.name"), F.length("r.name")))


def one_to_one(pairs: DataFrame, left: str, right: str, order: list[str]) -> DataFrame:
    """Pairs names one to one: the first pair by ``order``, then the next among names still free.

    A pair that comes first for both its names is certain, whatever happens to the others. All
    such pairs are taken at once and their names leave; this repeats until no pair is left.
    """
    rank, taken = F.struct(*order), None
    while True:
        best = [F.min(rank).over(Window.partitionBy(side)) for side in (left, right)]
        marked = stored(pairs.withColumn("taken", (best[0] == rank) & (best[1] == rank)), "pairs")
        sure, pairs = marked.where("taken").drop("taken"), marked.where("not taken").drop("taken")
        taken = sure if taken is None else taken.unionAll(sure)
        if pairs.isEmpty():
            return taken
        pairs = (pairs.join(sure.select(left), left, "left_anti")
                 .join(sure.select(right), right, "left_anti").select(*pairs.columns))


def suggest_state_aliases(codes: DataFrame, gdp: DataFrame) -> DataFrame:
    """``state_name``, ``alias`` and ``distance`` for names of the code list that match no product
    row, each with the free product name that it most resembles.

    Names are compared trimmed and upper-cased. The alias is what :func:`dim_state_all_codes
    <portolan.plans.dimensions.dim_state_all_codes>` needs to look the state's figures up.
    """
    products = gdp.select(F.upper(F.trim("state")).alias("alias")).dropna().distinct()
    names = codes.select("state_name").dropna().distinct()
    lost = names.join(products, names.state_name == products["alias"], "left_anti").select(
        "state_name", F.upper(F.trim("state_name")).alias("name"))
    free = products.join(names, names.state_name == products["alias"], "left_anti").select(
        "alias", F.col("alias").alias("name"))
    pairs = similar_names(lost, free).select("l.state_name", "r.alias", "distance")
    return one_to_one(pairs, "state_name", "alias", ["distance", "state_name", "alias"])


def as_aliases(suggested: DataFrame) -> dict[str, str]:
    """The suggestions as the map that the state dimension takes; as small as the state list."""
    return {r.state_name: r.alias for r in suggested.collect()}
