import datetime as dt
import decimal
import os



from feedkit import schemas
from feedkit.operators.filters import keep_non_negative
from feedkit.operators.transform import chain, flat_map
from feedkit.plans import squares
from feedkit.sources.files import read_landed_lines
from feedkit.sources.tables import conform, read_table
from tests.helpers import multiset, plan_text

T = dt.datetime(2024, 1, 1)


def test_landed_files_read_with_line_numbers(spark, out_dir):
    a = ["Column1,Column2,Column3\r", "a,1,x\r", "", "b,2,y"]
    b = [" Column1 , Column2 ,Column3"] + [f"k{i},{i},z" for i in range(2000)]
    for name, lines in (("a.csv", a), ("b.csv", b)):
        with open(os.path.join(out_dir, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    # small splits so that one file spans several tasks
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_landed_lines(spark, [os.path.join(out_dir, "a.csv"), os.path.join(out_dir, "b.csv")]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), []).append((r.line_no, r.line))
    assert sorted(by_file["a.csv"]) == list(enumerate(a, start=1))
    assert sorted(by_file["b.csv"]) == list(enumerate(b, start=1))


def test_landed_lines_are_not_shuffled(spark, out_dir):
    with open(os.path.join(out_dir, "c.csv"), "w", encoding="utf-8") as f:
        f.write("h\nx\n")
    text = plan_text(read_landed_lines(spark, out_dir))
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text
    # the only exchanges feed the per-split counts, never the lines themselves
    assert "hashpartitioning(file_name" in text and "hashpartitioning(line" not in text


def test_conform_casts_to_declared_types(spark):
    df = spark.createDataFrame([(1, 5, T, "extra")], "id INT, value INT, recorded_at TIMESTAMP_NTZ, other STRING")
    out = conform(df, schemas.READINGS)
    assert out.dtypes == [("id", "bigint"), ("value", "bigint"), ("recorded_at", "timestamp_ntz")]


def square_non_negative(record):
    """A caller's generator: yields nothing, one or two records."""
    v = record["value"]
    if v is None:
        return
    if v >= 0:
        yield {"id": record["id"], "value": decimal.Decimal(v * v)}
    if v == 0:
        yield {"id": record["id"], "value": decimal.Decimal(0)}


def test_flat_map_equals_brute_force(spark, tables_dir):
    df = read_table(spark, tables_dir, "readings")
    got = flat_map(df, square_non_negative, schemas.SQUARES)
    expected = [out for row in df.collect() for out in square_non_negative(row.asDict())]
    assert multiset(got.collect()) == multiset((r["id"], r["value"]) for r in expected)


def test_chain_applies_steps_with_parameters(spark):
    df = spark.createDataFrame([(1, -2, T), (2, 3, T), (3, None, T)], schemas.READINGS)
    got = chain(df, [(keep_non_negative, {"name": "value"}), squares.square_values])
    assert [(r.id, int(r.value)) for r in got.collect()] == [(2, 9)]



def test_partitioned_jdbc_read_needs_bounds(spark):
    import pytest

    from feedkit.sources.query import read_jdbc_query

    with pytest.raises(ValueError, match="lower_bound"):
        read_jdbc_query(spark, "jdbc:none://", "SELECT 1", partition_column="id")


def test_spread_only_repartitions_narrow_input(spark):
    from feedkit.operators.partitioning import spread, task_slots

    slots = task_slots(spark.range(1))
    wide = spark.range(0, 1000, numPartitions=slots * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == slots
    assert "RoundRobinPartitioning" in plan_text(spread_out)
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))


def test_job_description_is_restored(spark):
    from feedkit.session import job_description

    sc = spark.sparkContext
    sc.setJobDescription("outer")
    with job_description(spark, "inner step"):
        assert sc.getLocalProperty("spark.job.description") == "inner step"
    assert sc.getLocalProperty("spark.job.description") == "outer"
    sc.setLocalProperty("spark.job.description", None)


def test_landed_folders_are_listed_by_few_tasks(spark, out_dir):
    for i in range(40):
        os.makedirs(f"{out_dir}/in/day={i}")
        with open(f"{out_dir}/in/day={i}/a.csv", "w") as f:
            f.write(f"h\n{i}\n")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "list and read landed folders")
    try:
        lines = read_landed_lines(spark, f"{out_dir}/in")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * sc.defaultParallelism
    assert sorted(r.line for r in lines.where("line_no = 2").collect()) == sorted(str(i) for i in range(40))
