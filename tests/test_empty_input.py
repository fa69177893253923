"""Every job on empty tables: no errors, zero counts, null rates."""

import inspect

import pytest

from scarcity import jobs
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), [], [])


def _jobs():
    return [
        (name, fn)
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == "scarcity.jobs" and not name.startswith("_")
    ]


@pytest.mark.parametrize("name, fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_job_runs_on_empty_tables(spark, empty, name, fn, tmp_path):
    kwargs = {"store_root": str(tmp_path / "store")} if "store_root" in inspect.signature(fn).parameters else {}
    rows = fn(spark, empty, **kwargs).collect()
    expected = {
        "shortage_overview": [(0, 0, 0, 0)],
        "brand_share": [("Branded Drug", 0, 0.0), ("Generic/Unbranded", 0, 0.0)],
        "join_coverage": [("ndc_join_coverage", 0, 0, 0, None)],
        "enriched_non_empty": [("shortages_with_ndc_status", "FAIL", 0)],
        "duplicate_ids": [("duplicate_shortage_ids", 0)],
        "latest_update": [("latest_update_date", None)],
        "duration_stats": [(0, None, None, None, None, None, None, None)],
        "approx_duration_quantiles": [(0, None, None, None, None, None)],
    }
    if name in expected:
        assert sorted(map(tuple, rows)) == expected[name]
    if name == "match_rate":
        assert sorted(map(tuple, rows)) == [
            ("Matched with NDC Data", 0, None), ("Total Shortage Records", 0, None), ("Unmatched (No NDC Found)", 0, None)
        ]
    if name == "missing_keys":
        assert all(r["issue_count"] == 0 for r in rows) and len(rows) == 3
