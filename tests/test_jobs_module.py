"""Every public job takes (spark, root) first and says what it returns."""

from __future__ import annotations

import inspect

from portolan import jobs

HELPERS = {"parse_month", "loaded_period_range", "load_everything", "read_table",
           "table_path", "join_path", "new_run_folder", "file_period"}


def test_jobs_take_spark_and_root_and_are_described():
    found = 0
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in HELPERS or fn.__module__ != jobs.__name__:
            continue
        found += 1
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "root"], name
        assert (fn.__doc__ or "").strip(), name
    assert found >= 60
