"""Suffix tokens naming items the order lacks, against a direct computation."""

from tracklink.operators.order_checks import foreign_item_refs

PARCEL_SCHEMA = "file_name string, line_no int, order_id long, item_refs array<string>"
ITEM_SCHEMA = "order_ref string, item_id string"


def test_unknown_tokens_in_order(spark):
    items = [(f"1_{i}", f"i{i}") for i in range(500)]  # order 1 has many items
    items += [("2", "x"), ("2_b", "y"), ("abc", "z"), ("3.5", "w")]  # the last two have no order number
    parcels = [
        ("f", 1, 1, ["i3", "nope", "", "nope", "i499"]),
        ("f", 2, 1, ["i1"]),
        ("f", 3, 2, ["y", "z", "x"]),
        ("g", 1, 9, ["", "q", "q"]),  # order 9 has no items at all
        ("g", 2, 2, []),
    ]
    got = {
        (r.file_name, r.line_no): (r.order_id, list(r.unknown_refs))
        for r in foreign_item_refs(
            spark.createDataFrame(parcels, PARCEL_SCHEMA), spark.createDataFrame(items, ITEM_SCHEMA)
        ).collect()
    }
    known = {}
    for ref, item in items:
        prefix = ref.split("_", 1)[0]
        if prefix.lstrip("+-").isdigit():
            known.setdefault(int(prefix), set()).add(item)
    want = {}
    for f, n, order, refs in parcels:
        unknown = [t for t in refs if t != "" and t not in known.get(order, set())]
        if unknown:
            want[(f, n)] = (order, unknown)
    assert got == want
    assert got[("f", 1)] == (1, ["nope", "nope"])
