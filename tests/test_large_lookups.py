"""Large lookup tables become several source files, since one task reads a whole file."""

from __future__ import annotations

from portolan.sources.roundtrip import LOOKUP_DIALECTS, _text_schema, read_lookup, write_lookup
from portolan.storage import join_path, list_folder


def test_a_large_table_is_written_as_several_files(spark, scratch):
    """The values are made up for the test."""
    rows = [(str(i), f'"a", {i}\nb ') for i in range(50)]
    table = spark.createDataFrame(rows, "code string, label string").coalesce(1)
    path, dialect = join_path(scratch, "lookup"), LOOKUP_DIALECTS["airlines"]
    write_lookup(table, path, dialect, rows_per_file=20)
    assert sum(n.endswith(".csv") for n in list_folder(spark, path)) == 3
    back = read_lookup(spark, path, _text_schema(table), dialect)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
