"""Cleaning of the code lists: port labels and carrier codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions import cut_state_suffix

# Placeholder port names (compared with all spaces removed, case-sensitive): the label
# program marks unknown or unassigned ports with them.
PORT_PLACEHOLDER_PREFIXES = ("NOTREPORTED", "NoPORTCode")

# A valid carrier code: two upper-case letters or digits.
CARRIER_CODE_PATTERN = r"^[A-Z0-9]{2}\z"


def parse_port_labels(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines of a ``'CODE' = 'LABEL'`` program section as (port_code, label).

    Only lines holding '=' give a row; comments, headers, blank and ';' lines and lines that
    lost their separator give none. The code is the text in the first pair of single quotes;
    the label is what follows the first '=', without surrounding blanks and quotes, so a
    stray quote after the label disappears. Case is kept.
    """
    v = F.col(column)
    after_equals = F.substr(v, F.instr(v, "=") + 1)
    label = F.trim(F.btrim(F.btrim(after_equals, F.lit(" \t")), F.lit("'")))
    return (lines.where(v.contains("="))
            .select(F.trim(F.regexp_extract(v, r"'([^']*)'", 1)).alias("port_code"),
                    label.alias("label")))


def clean_ports(parsed: DataFrame) -> DataFrame:
    """Ports as (city_code, city_name, state).

    The label splits at commas into city name and state (null without a comma); a state whose
    third character is '(', '#' or a space is cut to two characters; ports whose name is a
    placeholder are dropped. Case is kept and a foreign country name stays in ``state``.
    """
    parts = F.split(F.col("label"), ",")
    city_name = F.trim(F.get(parts, 0))
    state = F.trim(F.get(parts, 1))
    squeezed = F.replace(F.col("city_name"), F.lit(" "), F.lit(""))
    placeholder = None
    for prefix in PORT_PLACEHOLDER_PREFIXES:
        test = squeezed.startswith(prefix)
        placeholder = test if placeholder is None else placeholder | test
    return (parsed.select(F.col("port_code").alias("city_code"),
                          city_name.alias("city_name"),
                          cut_state_suffix(state).alias("state"))
            .where(~F.coalesce(placeholder, F.lit(False))))


def clean_airlines(raw: DataFrame) -> DataFrame:
    """Carriers whose code, trimmed of spaces, is two upper-case letters or digits. Kept rows
    pass unchanged (a leading space stays); repeats and shared codes stay."""
    return raw.where(F.coalesce(F.trim(F.col("iata_code")).rlike(CARRIER_CODE_PATTERN),
                                F.lit(False)))


# Reference SQL (DuckDB): data lines of the port section as (port_code, label).
PARSE_PORT_LABELS_SQL = r"""
select trim(regexp_extract(value, '''([^'']*)''', 1)) as port_code,
       trim(trim(trim(substr(value, strpos(value, '=') + 1), ' ' || chr(9)), ''''), ' ') as label
from port_labels
where strpos(value, '=') > 0
"""

# Reference SQL (DuckDB): cleaned ports.
CLEAN_PORTS_SQL = f"""
with parsed as ({PARSE_PORT_LABELS_SQL}),
split_labels as (
  select port_code,
         trim(string_split(label, ',')[1], ' ') as city_name,
         trim(string_split(label, ',')[2], ' ') as state
  from parsed)
select port_code as city_code, city_name,
       case when substr(state, 3, 1) in ('(', '#', ' ') then left(state, 2) else state end
         as state
from split_labels
where not (replace(city_name, ' ', '') like 'NOTREPORTED%'
           or replace(city_name, ' ', '') like 'NoPORTCode%')
"""

# Reference SQL (DuckDB): carriers with a valid code.
CLEAN_AIRLINES_SQL = """
select * from airlines
where regexp_full_match(trim(iata_code, ' '), '[A-Z0-9]{2}')
"""
