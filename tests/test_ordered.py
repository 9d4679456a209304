"""Dense numbering and running totals against a brute-force order."""

import datetime
import random

from pyspark.sql import functions as F

from patientlens.operators.ordered import TASK_ROWS, carry, dense_number, in_ranges, in_tasks, running_count


def test_dense_number_is_partition_independent(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, rng.randint(0, 50)]), rng.randint(0, 10 ** 6)) for _ in range(2000)]
    rows += rows[:100]  # exact copies take adjacent numbers
    df = spark.createDataFrame(rows, "a int, b int")
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for parts in (1, 7):
        got = dense_number(df.repartition(parts), ["a", "b"], "k").collect()
        ordered = sorted(got, key=lambda r: r.k)
        assert [r.k for r in ordered] == list(range(1, len(rows) + 1))
        assert [(r.a, r.b) for r in ordered] == expected


def test_dense_number_on_text_keys(spark):
    words = ["", "a", "ab", "abc", "b", "ba", "Z", "é", "ée", None, "abcdefgh", "abcdefgi"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = sorted(dense_number(df, ["w"], "k").collect(), key=lambda r: r.k)
    expected = [None] + sorted((w for w in words if w is not None), key=lambda s: s.encode())
    assert [r.w for r in got] == expected


def test_running_count_matches_prefix_sums(spark):
    rng = random.Random(3)
    rows = [(g, float(v), rng.randint(1, 5)) for g in ("x", "y") for v in rng.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r.g, r.v): r.cum for r in running_count(df, ["g"], ["v"], "w").collect()}
    for g in ("x", "y"):
        total = 0
        for _, v, w in sorted(r for r in rows if r[0] == g):
            total += w
            assert got[(g, float(v))] == total


def test_one_busy_value_and_a_clock_change(spark):
    """Times without zone keep their order in a session zone whose clocks change."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start = datetime.datetime(2025, 3, 9)
        rows = [(start + datetime.timedelta(minutes=k % 600 if k % 3 else 0), k) for k in range(3000)]
        df = spark.createDataFrame(rows, "t timestamp_ntz, n int")
        got = sorted(dense_number(df, ["t", "n"], "k").collect(), key=lambda r: r.k)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.k for r in got] == list(range(1, 3001))
    assert [(r.t, r.n) for r in got] == sorted(rows)


def test_values_are_carried_through_ranges_that_one_key_fills(spark):
    rng = random.Random(5)
    rows = [("hot" if n % 3 else rng.choice([None, "a", "z"]), n, rng.choice([None, None, n])) for n in range(4000)]
    df = spark.createDataFrame(rows, "k string, n int, v int")
    partitions = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one range
    try:
        ranges = in_ranges(df, ["k", "n"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions)
    assert ranges.filter("k = 'hot'").select("_range").distinct().count() > 2
    upto = carry(ranges, "k", {"last": F.col("v")})
    both = carry(upto, "k", {"next": F.col("v"), "next_row": F.col("n")}, skip_own=True, backwards=True)
    expected, newest = {}, {}
    for k, n, v in rows:
        newest[k] = n if v is not None else newest.get(k)
        expected[n] = [newest[k]]
    following, behind = {}, {}
    for k, n, v in reversed(rows):
        expected[n] += [following.get(k), behind.get(k)]
        behind[k] = n
        if v is not None:
            following[k] = v
    assert {r.n: [r["last"], r["next"], r.next_row] for r in both.collect()} == expected


def test_ranges_and_tasks_stay_small_however_large_the_table_is(spark):
    rows = in_tasks(in_ranges(spark.range(2 * TASK_ROWS, numPartitions=2), ["id"]))
    assert rows.rdd.getNumPartitions() == 3
    assert rows.groupBy("_range").count().agg({"count": "max"}).first()[0] <= TASK_ROWS // 8
