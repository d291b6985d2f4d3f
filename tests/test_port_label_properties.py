"""Port-label parsing and cleaning against a plain-Python statement of the same rules, on
randomly generated lines full of quotes, tabs, commas and separators."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from portolan.plans.cleaning import clean_ports, parse_port_labels

ALPHABET = "AB NY'=\t,(#xo-"


def expected_parse(line: str):
    if "=" not in line:
        return None
    m = re.search(r"'([^']*)'", line)
    code = (m.group(1) if m else "").strip(" ")
    label = line[line.index("=") + 1:].strip(" \t").strip("'").strip(" ")
    return code, label


def expected_clean(code: str, label: str):
    parts = label.split(",")
    city = parts[0].strip(" ")
    state = parts[1].strip(" ") if len(parts) > 1 else None
    if state is not None and len(state) >= 3 and state[2] in "(# ":
        state = state[:2]
    squeezed = city.replace(" ", "")
    if squeezed.startswith("NOTREPORTED") or squeezed.startswith("NoPORTCode"):
        return None
    return code, city, state


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=20, max_size=120))
def test_parse_and_clean_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    parsed = parse_port_labels(df).collect()
    want = [p for p in (expected_parse(v) for v in lines) if p is not None]
    assert sorted(tuple(r) for r in parsed) == sorted(want)
    cleaned = clean_ports(parse_port_labels(df)).collect()
    want_clean = [c for c in (expected_clean(*p) for p in want) if c is not None]
    def key(r):
        return tuple("" if v is None else v for v in r)
    assert sorted((tuple(r) for r in cleaned), key=key) == sorted(want_clean, key=key)
