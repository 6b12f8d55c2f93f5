import random

from pyspark.sql import functions as F

from feedkit.operators.running import running_totals


def test_running_totals_per_group_equal_a_plain_loop(spark):
    """One group holds most rows and spans several blocks; another is NULL."""
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i, rng.choice([None, 1, 5, -2])) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k INT, at INT, v INT").repartition(5)
    got = running_totals(df, [F.col("at").desc()], {"n": F.lit(1), "total": F.col("v")}, by=["k"],
                         latest={"now": F.col("v")}, previous={"before": F.col("v")})
    want, n, total, last = [], {}, {}, {}
    for k, at, v in sorted(rows, key=lambda r: -r[1]):
        n[k] = n.get(k, 0) + 1
        total[k] = total.get(k) if v is None else (total.get(k) or 0) + v
        before = last.get(k)
        last[k] = before if v is None else v
        want.append((k, at, v, n[k], total[k], last[k], before))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_running_totals_of_a_whole_table(spark):
    df = spark.range(1000).repartition(7)
    got = running_totals(df, [F.col("id")], {"total": F.col("id")}).orderBy("id").collect()
    assert [r.total for r in got] == [i * (i + 1) // 2 for i in range(1000)]


def test_running_totals_of_nothing(spark):
    assert running_totals(spark.range(0), [F.col("id")], {"total": F.col("id")}).collect() == []
