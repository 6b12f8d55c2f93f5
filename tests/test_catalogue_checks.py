import random
from collections import Counter
from datetime import datetime

import pytest

from feedkit import queries as q
from feedkit import schemas
from feedkit.plans import name_variants, redeliveries, stock_transfers, table_profile
from tests.helpers import duckdb_rows, multiset, plan_text

CASES = {
    "feed_redelivery_changes": (q.feed_redelivery_changes, redeliveries.REDELIVERY_CHANGES_SQL),
    "stock_transfer_plan": (q.stock_transfer_plan, stock_transfers.STOCK_TRANSFER_PLAN_SQL),
    "table_profile": (q.table_profile, table_profile.RAW_TABLES_PROFILE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, data_root, name, folder):
    build, sql = CASES[name]
    assert multiset(build(spark, f"{data_root}/{folder}").collect()) == multiset(duckdb_rows(f"{data_root}/{folder}", sql))


def test_redelivery_counts_repeated_lines(spark, out_dir):
    first, second, third = (datetime(2024, 4, d, 5) for d in (1, 2, 3))
    files = {
        ("a.csv", first): ["h", "x", "x", "y\r", ""], ("a.csv", second): ["other header", "y", "x", "z", "x", "x"],
        ("a.csv", third): ["h"], ("once.csv", first): ["h", "x"], ("same.csv", first): ["h", "x"], ("same.csv", second): ["h", "x\r"],
    }
    rows = [(f, i, line, at) for (f, at), lines in files.items() for i, line in enumerate(lines, 1)]
    feed = spark.createDataFrame(rows, schemas.FEED_LINES)
    got = {tuple(r) for r in redeliveries.run_redelivery_changes(spark, feed, f"{out_dir}/changes").collect()}
    assert got == {("a.csv", second, first, 3, 2, 1), ("a.csv", third, second, 0, 0, 5), ("same.csv", second, first, 1, 0, 0)}
    changes = spark.read.parquet(f"{out_dir}/changes").where("landed_at = timestamp_ntz'2024-04-02 05:00:00'")
    assert {tuple(r)[3:] for r in changes.collect()} == {("x", 1, 0), ("z", 1, 0), ("", 0, 1)}
    assert redeliveries.run_redelivery_changes(spark, feed.limit(0), f"{out_dir}/none").count() == 0


def plan_unit_by_unit(held):
    """Move single units from the first giver to the first receiver, until either side runs out."""
    give = [c for c in sorted(held) for _ in range(held[c] - 100)]
    need = [c for c in sorted(held) for _ in range(50 - held[c])]
    return Counter(zip(give, need))


def test_transfers_move_unit_by_unit(spark):
    rng = random.Random(5)
    held = {p: {f"W{w:02}": rng.choice([-20, 0, 49, 50, 75, 100, 101, 130, 260]) for w in range(rng.randint(1, 9))} for p in range(40)}
    rows = [(p, part, None, rng.choice([w, w.lower(), f" {w}\t"])) for p, ws in held.items() for w, n in ws.items() for part in (n - 7, None, 7)]
    rows += [(None, 500, None, "W01"), (1, 500, None, None)]
    got = stock_transfers.stock_transfer_plan(spark.createDataFrame(rows, schemas.INVENTORY)).collect()
    expected = {(p, *pair): n for p, ws in held.items() for pair, n in plan_unit_by_unit(ws).items()}
    assert {tuple(r)[:3]: int(r.moved_units) for r in got} == expected
    assert len(got) == len(expected) > 20


def test_profile_of_odd_values(spark):
    nan, long = float("nan"), "é" * 100
    table = spark.createDataFrame([(0.0, long), (-0.0, long), (nan, ""), (nan, "a"), (nan, None), (None, long + "e")], "x DOUBLE, `a b` STRING")
    got = {r.column_name: tuple(r)[2:] for r in table_profile.table_profile({"t": table}).collect()}
    assert got == {"x": (6, 1, 2, 3, None), "a b": (6, 1, 4, 2, 101)}
    assert {tuple(r) for r in table_profile.table_profile({"t": table.limit(0)}).collect()} == {
        ("t", "x", 0, 0, 0, 0, None), ("t", "a b", 0, 0, 0, 0, None)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_names_equal_comparing_every_pair(spark):
    rng = random.Random(11)
    names = {"a", "b", "ab", "abc", "é", "lamp 12", "lamp 13", "lampe 12", "1 lamp 2", "x" * 300}
    for base in ["velvet lamp 12", "café señor 7", "😀 mug", "abab", "long name " * 12]:
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(text) + 1)
                text[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "1", "😀"])
            names.add("".join(text).strip())
    names.discard("")
    rows = [(i, rng.choice([n, n.upper(), f" {n}\r\n"])) for i, n in enumerate(sorted(names)) for _ in range(2)]
    rows += [(900, "LAMP 12"), (None, "lamp 12"), (1, None), (2, " \t")]
    products = spark.createDataFrame(rows, "product_id BIGINT, product_name STRING")
    got = {(r.name_a, r.name_b): r.edits for r in name_variants.misspelt_names(products).collect()}
    digits = {n: "".join(c for c in n if c in "0123456789") for n in names}
    close = {(a, b): edits(a, b) for a in names for b in names if a < b and abs(len(a) - len(b)) < 3 and digits[a] == digits[b]}
    assert got == {pair: n for pair, n in close.items() if n <= 2}
    listed = name_variants.misspelt_names(products).where("name_a = 'lamp 12' AND name_b = 'lampe 12'").first()
    assert (listed.products_a, listed.products_b) == (2, 1)


def test_search_keys_of_names_are_never_broadcast(spark, tables_dir):
    assert "Broadcast" not in plan_text(q.misspelt_product_names(spark, tables_dir))
