"""Readers of the source file dialects.

Delimited files are read by header with every column as text and then selected by name:
a declared schema would bind by position, so a file with an extra or reordered column
would silently fill the wrong fields. Declared types are then applied with ``try_cast``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from portolan.plans.cleaning import parse_port_labels


def header_key(name: str) -> str:
    """A header name as it is compared: ``Total Population`` names ``total_population``."""
    return re.sub("[^0-9a-z]+", "_", name.strip().lower())


def scan_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   quote: str = '"', escape: str | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Delimited text with a header line, columns matched by header name, whatever its
    case and whether spaces or underscores part its words.

    ``escape`` defaults to the quote character (a doubled quote inside a quoted value).
    Leading and trailing spaces of values are kept. Raises when a declared column is
    missing from the header.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", quote)
           .option("escape", escape if escape is not None else quote)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", multi_line).option("mode", "PERMISSIVE")
           .csv(path))
    present = {header_key(c): c for c in raw.columns}
    missing = [f.name for f in schema.fields if header_key(f.name) not in present]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{present[header_key(f.name)]}`")
        cols.append((c if isinstance(f.dataType, StringType) else c.try_cast(f.dataType))
                    .alias(f.name))
    return raw.select(*cols)


def scan_csv(spark: SparkSession, path: str, schema: StructType,
             multi_line: bool = False) -> DataFrame:
    """Comma-separated text with a header, double quotes; with ``multi_line`` quoted values may
    hold line breaks, and each file is read by one task."""
    return scan_delimited(spark, path, schema, multi_line=multi_line)


def scan_json(spark: SparkSession, path: str, schema: StructType,
              multi_line: bool = True) -> DataFrame:
    """JSON records: with ``multi_line`` each file is one document (an array of records or
    one record); otherwise one record per line."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def scan_code_labels(spark: SparkSession, path: str) -> DataFrame:
    """``'CODE' = 'LABEL'`` lines of a code-label program as (port_code, label)."""
    return parse_port_labels(spark.read.text(path))
