"""Order groups against a plain union-find, and the approximate reports against exact counts."""

from collections import Counter, defaultdict

import duckdb
import pytest

from tracklink.operators.groups import consolidated_order_groups
from tracklink.plans import checks
from tracklink.plans import reference_sql as R

TABLES = ("shop_settings", "run_profiles", "order_headers", "order_items", "manifest_lines")


def _union_find_groups(pairs):
    """Expected rows (order_id, group_id, group_orders, group_parcels) by a plain union-find."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=repr)] = min(ra, rb, key=repr)

    edges = {(o, p) for o, p in pairs if o is not None and p is not None}
    for o, p in edges:
        union(("o", o), ("p", p))
    members = defaultdict(lambda: (set(), set()))
    for o, p in edges:
        root = find(("o", o))
        members[root][0].add(o)
        members[root][1].add(p)
    rows = set()
    for orders, parcels in members.values():
        least = min(orders)
        for o in orders:
            rows.add((o, least, len(orders), len(parcels)))
    return rows


def test_groups_of_built_graph(spark):
    pairs = []
    # A chain of 300 orders, each sharing one parcel with the next.
    for i in range(1, 301):
        pairs.append((1000 + i, f"chain-{i}"))
        pairs.append((1000 + i + 1, f"chain-{i}"))
    # A star: one parcel shared by 50 orders, one of which also has its own parcel.
    pairs += [(5000 + i, "star") for i in range(50)] + [(5007, "own")]
    # Lone orders, a repeated row, negative ids, and rows without a parcel or an order.
    pairs += [(7, "a"), (7, "a"), (7, "b"), (-3, "neg"), (-4, "neg"), (8, None), (None, "c")]
    # Highest ids first so that the least label has to travel the whole chain.
    pairs.sort(key=lambda r: -(r[0] or 0))
    df = spark.createDataFrame(pairs, "order_id bigint, parcel_number string")
    got = {tuple(r) for r in consolidated_order_groups(df).collect()}
    assert got == _union_find_groups(pairs)
    assert (1301, 1001, 301, 300) in got


def test_groups_of_empty_input(spark):
    df = spark.createDataFrame([], "order_id bigint, parcel_number string")
    assert consolidated_order_groups(df).collect() == []


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet'")
    return con


def test_groups_of_the_tables(spark, duck, sf01):
    pairs = duck.execute(f"SELECT order_id, parcel_number FROM ({R.LOAD_PARCELS_SQL})").fetchall()
    got = {tuple(r) for r in checks.consolidated_order_groups(spark, sf01).collect()}
    assert got == _union_find_groups(pairs)


def test_approx_daily_parcels_within_five_percent(spark, duck, sf01):
    exact = {
        d: (lines, parcels)
        for d, lines, parcels in duck.execute(
            f"""SELECT CAST(a.arrived_at AS DATE), count(*), count(DISTINCT p.parcel_number)
                FROM ({R.LOAD_PARCELS_SQL}) p
                JOIN (SELECT file_name, min(arrived_at) AS arrived_at FROM manifest_lines GROUP BY 1) a
                USING (file_name) GROUP BY 1"""
        ).fetchall()
    }
    got = {r["arrival_date"]: (r["lines"], r["approx_parcels"]) for r in checks.approx_daily_parcels(spark, sf01).collect()}
    assert set(got) == set(exact)
    for day, (lines, approx) in got.items():
        assert lines == exact[day][0]
        assert abs(approx - exact[day][1]) <= 0.05 * exact[day][1]


def test_approx_ship_lag_quantiles_rank_bounds(spark, duck, sf01):
    lags = defaultdict(list)
    for shop, lag in duck.execute(
        f"""WITH {R._ASSIGNMENTS},
            arrivals AS (SELECT file_name, min(arrived_at) AS arrived_at FROM manifest_lines GROUP BY 1)
            SELECT a.shop_key, (epoch_us(r.arrived_at) - epoch_us(a.placed_at)) / 3600000000.0
            FROM assignments a JOIN arrivals r USING (file_name) WHERE a.placed_at IS NOT NULL"""
    ).fetchall():
        lags[shop].append(lag)
    got = {r["shop_key"]: r for r in checks.approx_ship_lag_quantiles(spark, sf01).collect()}
    assert set(got) == set(lags)
    for shop, values in lags.items():
        values.sort()
        n = len(values)
        row = got[shop]
        assert row["shipments"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-9]
            assert ranks, (shop, col)
            assert any(abs(rank - q * n) <= 0.01 * n for rank in ranks), (shop, col)


def test_approx_top_unmatched_zips_bounds(spark, duck, sf01):
    true = Counter(
        dict(duck.execute(
            f"SELECT zip, count(*) FROM ({R.UNMATCHED_OPEN_ITEMS_SQL}) WHERE zip IS NOT NULL GROUP BY zip"
        ).fetchall())
    )
    n = sum(true.values())
    got = {r["zip"]: r["approx_count"] for r in checks.approx_top_unmatched_zips(spark, sf01).collect()}
    assert 0 < len(got) <= 20
    twentieth = sorted(true.values(), reverse=True)[min(19, len(true) - 1)]
    for z, c in got.items():
        assert abs(c - true[z]) <= 0.005 * n
        assert true[z] >= twentieth - 0.01 * n
    for z, c in true.items():
        if c > twentieth + 0.01 * n:
            assert z in got
