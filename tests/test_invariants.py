"""Laws that hold whatever the data: sizes, pair counts, day-count bounds, partition independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from launchframe.operators.sequences import sequence_within
from launchframe.plans import analysis, reuse, tables
from tests.compare import spark_rows


def test_outer_cores_match_array_sizes(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/launch_docs.parquet")
    keyed = docs.where("id is not null")
    want = keyed.agg(F.sum(F.greatest(F.coalesce(F.size("cores"), F.lit(0)), F.lit(1)))).first()[0]
    assert tables.cores_outer(docs).count() == want
    want_failures = keyed.agg(F.sum(F.coalesce(F.size("failures"), F.lit(0)))).first()[0]
    assert tables.failures_table(docs).count() == want_failures


def test_pairs_per_core_are_uses_minus_one(spark, data_dir):
    root = f"{data_dir}/odd"
    uses = reuse.join_cores_launches_job(spark, root).groupBy("core").count()
    pairs = reuse.join_adjacent_uses_job(spark, root).groupBy("core").agg(F.count(F.lit(1)).alias("pairs"))
    joined = uses.join(pairs, "core", "left").select("core", "count", F.coalesce("pairs", F.lit(0)).alias("pairs"))
    assert joined.where(F.col("pairs") != F.col("count") - 1).count() == 0


def test_calendar_minus_elapsed_is_zero_or_one(spark, data_dir):
    root = f"{data_dir}/odd"
    cal = reuse.days_calendar_job(spark, root)
    ela = reuse.days_elapsed_job(spark, root)
    diff = cal.join(ela, ["core", "launch_order"]).select((F.col("days_calendar") - F.col("days_elapsed")).alias("d"))
    assert {r.d for r in diff.where("d is not null").distinct().collect()} <= {0, 1}
    assert diff.count() == cal.count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((sorted(spark_rows(reuse.quick_reuse_job(spark, root)), key=repr),
                            spark_rows(analysis.mean_turnaround_job(spark, root))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


events = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 6)),
                            st.sampled_from(["x", "y"])), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, slices=st.integers(1, 6))
def test_sequence_matches_sort_and_shift(spark, rows, slices):
    df = spark.createDataFrame(rows, "e string, t int, k string").withColumn("one", F.lit(1))
    out = sequence_within(df, "e", [F.col("t").asc_nulls_last(), F.col("k").asc()], ["t", "k"], slices=slices,
                          running=["one"])
    assert all(r.one_running == r.position for r in out.collect())
    got = sorted(((r.e, r.position, r.t, r.k, r.previous_t, r.previous_k) for r in out.collect()), key=repr)
    want = []
    for e in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == e]
        if e is None:
            want += [(None, None, t, k, None, None) for _, t, k in mine]
            continue
        mine.sort(key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        prev = (None, None)
        for i, (_, t, k) in enumerate(mine):
            want.append((e, i + 1, t, k) + prev)
            prev = (t, k)
    assert got == sorted(want, key=repr)


def test_second_sequence_keeps_the_slices_of_the_first(spark):
    rows = [("a", t + t // 7) for t in range(60)] + [("b", 1), ("b", 5), (None, 2), (None, 2)]
    order = [F.col("t").asc()]
    first = sequence_within(spark.createDataFrame(rows, "e string, t int"), "e", order, ["t"], slices=5, slice_as="slice")
    starts = F.col("previous_t").isNull() | (F.col("t") - F.col("previous_t") > 1)
    flagged = first.select("e", "t", "slice", starts.cast("int").alias("starts"))
    second = sequence_within(flagged, "e", order, [], running=["starts"], slice_as="slice").collect()
    assert len({r.slice for r in second if r.e == "a"}) > 1
    assert sorted((r.t, r.slice) for r in second) == sorted((r.t, r.slice) for r in first.collect())
    want = [("a", t + t // 7, t + 1, t // 7 + 1) for t in range(60)] + [("b", 1, 1, 1), ("b", 5, 2, 2), (None, 2, None, None), (None, 2, None, None)]
    assert sorted(((r.e, r.t, r.position, r.starts_running) for r in second), key=repr) == sorted(want, key=repr)
