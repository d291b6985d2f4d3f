"""Groups of travellers that look alike."""

from __future__ import annotations

from collections import Counter

import pytest

from portolan import jobs
from portolan.plans import release
from portolan.plans.facts import fact_arrivals
from tests.rows import arrivals_frame, month_record

K = 10


def check_groups(fact, out, k: int) -> int:
    """Checks every promise on the groups of ``out`` and returns their number."""
    own = Counter((r.immigrant_country, r.destination_state, r.age) for r in fact.collect())
    rows = Counter((tuple(r.countries), tuple(r.states), r.age_from, r.age_to) for r in out.collect())
    assert sum(rows.values()) == sum(own.values())
    order = lambda x: (x is not None, x)
    members = {g: Counter() for g in rows}
    for kind, n in own.items():
        country, state, age = kind
        fits = [g for g in rows if country in g[0] and state in g[1] and (
            g[2] is None if age is None else g[3] is not None and order(g[2]) <= order(age) <= order(g[3]))]
        assert len(fits) == 1, f"{kind} fits {fits}"
        members[fits[0]][kind] = n
    for group, kinds in members.items():
        total = sum(kinds.values())
        assert rows[group] == total >= k
        for column in range(3):
            values = sorted({kind[column] for kind in kinds}, key=order)
            assert list(group[column]) == values if column < 2 else group[3] == values[-1]
            below = 0
            for value in values[:-1]:
                below += sum(n for kind, n in kinds.items() if kind[column] == value)
                assert min(below, total - below) < k, "the group can be cut"
    return len(rows)


@pytest.mark.parametrize("at_once", [100, 50_000])
def test_groups_are_large_enough_and_no_larger(spark, odd_root, at_once):
    fact = jobs.fact(spark, odd_root).where("arrival_month = 7 and arrival_year = 2015")
    assert check_groups(fact, release.anonymous_arrivals(fact, K, at_once), K) > 20


def test_few_and_equal_travellers(spark):
    fact = fact_arrivals(arrivals_frame(spark, [month_record(2016, 1, n) for n in range(12)]))
    out = release.anonymous_arrivals(fact, 12)
    assert out.count() == 12 and set(map(str, out.collect())) == {str(out.first())}
    assert (out.first().countries, out.first().states, out.first().age_from) == ([101], [None], None)
    assert release.anonymous_arrivals(fact, 13).count() == 0
