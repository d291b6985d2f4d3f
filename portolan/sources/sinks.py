"""Writers: snapshots, partitioned tables and exports in the source dialects."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replaces an unpartitioned Parquet table. Spark writes ``_SUCCESS`` last, so a
    half-written table is recognisable."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "append",
                      compression: str | None = None, max_rows: int | None = None) -> None:
    """Writes a partitioned Parquet table.

    ``mode="append"`` adds files and changes nothing stored; ``mode="replace"`` replaces
    only the partitions that ``df`` has rows for (dynamic partition overwrite), leaving all
    others as they were. ``compression`` names the Parquet codec (Spark's default when
    None). A file holds at most ``max_rows`` rows (None: any number).
    """
    writer = df.write.partitionBy(*by)
    if compression:
        writer = writer.option("compression", compression)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", max_rows)
    if mode == "append":
        writer.mode("append").parquet(path)
    elif mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        raise ValueError(f"mode must be 'append' or 'replace', got {mode!r}")


def export_json(df: DataFrame, path: str) -> None:
    """JSON Lines, one record per row; a null field is left out of its record."""
    df.write.mode("overwrite").json(path)


def _json_array_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first = True
    for batch in batches:
        if batch.empty:
            continue
        records = batch["record"].tolist()
        lines = [("[" if first and i == 0 else ",") + r for i, r in enumerate(records)]
        first = False
        yield pd.DataFrame({"value": lines})
    if not first:
        yield pd.DataFrame({"value": ["]"]})


def export_json_array(df: DataFrame, path: str) -> None:
    """Each task writes one file holding a JSON array of its rows, one record per line.

    Records are encoded by Spark (``to_json``); the Python step only adds the brackets and
    separators, so no task ever holds more than one batch.
    """
    records = df.select(F.to_json(F.struct(*df.columns)).alias("record"))
    lines = records.mapInPandas(_json_array_lines, "value string")
    lines.write.mode("overwrite").text(path)


def export_delimited(df: DataFrame, path: str, sep: str = ",", quote: str = '"',
                     escape: str | None = None, max_rows: int = 0) -> None:
    """Delimited text with a header line. Values holding the separator or quote are quoted,
    a quote inside is doubled, leading or trailing spaces are kept, and an empty value is
    written as two quote characters (a null as nothing). A file holds at most ``max_rows`` rows
    (0: any number)."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("maxRecordsPerFile", max_rows)
     .option("quote", quote).option("escape", escape if escape is not None else quote)
     .option("emptyValue", quote * 2)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def export_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text with a header, double quotes."""
    export_delimited(df, path)
