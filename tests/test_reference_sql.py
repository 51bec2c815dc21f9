"""The jobs against the DuckDB statements of what they return, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from collections import Counter

import duckdb
import pytest

from tracklink.plans import checks, core, followup, ledgers
from tracklink.plans import reference_sql as R
from tracklink.plans.followup_sql import FOLLOWUP_SQL

TABLES = (
    "shop_settings", "run_profiles", "order_headers", "order_items", "manifest_lines",
    "submission_acks", "status_responses", "resend_acks",
)

JOB_MODULES = (core, checks, followup, ledgers)


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


CASES = sorted({**R.JOB_SQL, **FOLLOWUP_SQL}.items())


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name,sql", CASES, ids=[name for name, _ in CASES])
def test_job_matches_reference_sql(spark, duck, tables_dir, name, sql):
    df = _job(name)(spark, tables_dir)
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall())
    assert got == want
