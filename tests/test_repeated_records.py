"""Repeated records are found from hashes, and only they are shuffled."""

from __future__ import annotations

from portolan.plans import facts
from tests.compare import spark_rows
from tests.rows import arrivals_frame, month_record


def test_records_that_occur_once_are_not_shuffled(spark):
    rows = [month_record(2016, 1, i) for i in range(60)]
    raw = arrivals_frame(spark, rows + rows[:3] * 4)
    single, others = facts._by_repetition(raw)
    assert single.count() == 57 and others.count() == 15
    assert spark_rows(facts.dedupe_arrivals(raw)) == spark_rows(
        facts.fact_arrivals(arrivals_frame(spark, rows)))
    assert [r.copies for r in facts.duplicate_arrival_records(raw).collect()] == [5, 5, 5]


def test_shared_marks_lose_no_record(spark):
    rows = [month_record(2016, 1, i) for i in range(60)]
    single, others = facts._by_repetition(arrivals_frame(spark, rows + rows[:3]), marks=2)
    assert single.count() + others.count() == 63
    assert single.unionAll(others.dropDuplicates()).distinct().count() == 60


def test_zero_has_one_form_in_all_records(spark):
    raw = arrivals_frame(spark, [month_record(2016, 1, i, i94bir=-0.0) for i in (1, 2, 2)])
    assert [str(r.age) for r in facts.dedupe_arrivals(raw).collect()] == ["0.0", "0.0"]
