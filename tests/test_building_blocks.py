"""Size checks, counts before joins, first rows, and Spark SQL over a stored warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan.operators import joins
from portolan.operators.aggregates import top_k
from portolan.plans import quality, warehouse
from portolan.sources.tables import read_table
from tests.compare import spark_rows


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(1, "NOTREPORTED x", "ny ", "10"), (2, "Kaka", None, "x"), (3, None, "CA", " 4 "),
         (4, "Kaka", "ca", None), (4, "Kaka", "ca", None)],
        "id int, name string, state string, `Total Population` string")


def test_small_tables_are_told_by_their_rows(people):
    assert joins.row_count_at_most(people, 5) and not joins.row_count_at_most(people, 4)


def test_first_rows_in_order(people):
    assert [r.id for r in top_k(people, 2, [F.col("id").asc()]).collect()] == [1, 2]


def test_check_non_empty(spark, people):
    assert quality.check_non_empty(people, "people") is people
    with pytest.raises(quality.EmptyTable, match="people"):
        quality.check_non_empty(people.where("id > 9"), "people")


COUNTRIES_WITHOUT_NAME = """
select immigrant_country, count(*) from immigration_data
where immigrant_country not in (select code from country where code is not null)
group by all
"""


def test_sql_over_a_stored_warehouse(spark, scratch, small_root):
    inputs = {n: read_table(spark, small_root, n) for n in warehouse.RAW_INPUTS}
    warehouse.build_warehouse(spark, inputs, scratch, (2015, 7), (2016, 12))
    assert set(warehouse.register_views(spark, scratch)) == set(warehouse.WAREHOUSE_TABLES)
    fact = spark.table("immigration_data")
    known = {r.code for r in spark.table("country").collect()}
    counts = fact.groupBy("immigrant_country").count().collect()
    assert spark_rows(spark.sql(COUNTRIES_WITHOUT_NAME)) == sorted(
        (r[0], r[1]) for r in counts if r[0] is not None and r[0] not in known)
    assert fact.count() == inputs["arrivals"].count()


def test_count_then_join_equals_counting_joined_pairs(spark):
    fact = spark.createDataFrame([(k,) for k in ["a"] * 50 + ["b"] * 3 + [None] * 4 + ["z"]],
                                 "k string")
    dim = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, v int")
    counted = joins.count_then_join(fact, "k", dim, "key").groupBy("v") \
        .agg(F.sum("n").alias("pairs"))
    brute = fact.join(dim, fact.k == dim.key).groupBy("v").agg(F.count("*").alias("pairs"))
    assert spark_rows(counted) == spark_rows(brute)
    left = joins.count_then_join(fact, "k", dim, "key", how="left")
    assert left.agg(F.sum("n")).first()[0] == 50 * 2 + 3 + 4 + 1
