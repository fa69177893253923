"""Every query with reference SQL returns the same rows as DuckDB does on the
sample tables, compared as multisets with exact values and column names."""

import collections
import datetime as dt
import inspect

import duckdb
import pytest

from scarcity import jobs
from scarcity.plans import reference_sql as R

TABLES = ["ndc_products", "shortage_notices", "feed_envelopes"]


# Products of many factors, whose last digits depend on the order of multiplication.
LONG_PRODUCTS = {"shortage_survival"}


def _norm(v, name=None):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and name in LONG_PRODUCTS:
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _run_job(spark, name, folder, tmp_path):
    fn = getattr(jobs, name)
    kwargs = {}
    if "store_root" in inspect.signature(fn).parameters:
        kwargs["store_root"] = str(tmp_path / "store")
    return fn(spark, folder, **kwargs)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, sample_dir):
    folder = sample_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", R.names())
def test_query_matches_reference_sql(spark, sample, name, tmp_path):
    folder, con = sample
    df = _run_job(spark, name, folder, tmp_path)
    got = collections.Counter(tuple(_norm(x, name) for x in r) for r in df.collect())
    res = con.execute(R.reference_sql(name))
    cols = [c[0] for c in res.description]
    want = collections.Counter(tuple(_norm(x, name) for x in r) for r in res.fetchall())
    assert df.columns == cols
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


@pytest.fixture(scope="module")
def golden_sample(spark, tmp_path_factory):
    from tests.fixtures import GOLDEN_NOTICES, GOLDEN_PRODUCTS, write_tables

    folder = write_tables(spark, str(tmp_path_factory.mktemp("golden-sql")), GOLDEN_PRODUCTS, GOLDEN_NOTICES)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", R.names())
def test_query_matches_reference_sql_on_clean_tables(spark, golden_sample, name, tmp_path):
    """On the clean example the refresh validates and publishes, so the
    pipeline statements are checked on their success path too."""
    folder, con = golden_sample
    df = _run_job(spark, name, folder, tmp_path)
    got = collections.Counter(tuple(_norm(x, name) for x in r) for r in df.collect())
    want = collections.Counter(tuple(_norm(x, name) for x in r) for r in con.execute(R.reference_sql(name)).fetchall())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
