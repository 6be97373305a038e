"""The Parquet upsert agrees with a dictionary model over random sequences of batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.operators.tables import SourceKeyError, merge_columns, overwrite_table, read_table, replace_partitions, upsert
from pitwall.session import scratch_path

SCHEMA = "k bigint, part bigint, v string"

batch = st.dictionaries(
    keys=st.integers(min_value=0, max_value=12),
    values=st.one_of(st.none(), st.text(alphabet="abc", max_size=3)),
    min_size=1, max_size=8,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.lists(batch, min_size=1, max_size=3))
def test_upsert_matches_dictionary_model(spark, batches):
    path = scratch_path(spark, "property")
    model: dict[int, str | None] = {}
    for b in batches:
        rows = [(k, k % 4, v) for k, v in b.items()]
        upsert(spark, spark.createDataFrame(rows, SCHEMA), path, ["k"], "part", key_partitioned=True)
        model.update(b)
    got = {r["k"]: r["v"] for r in read_table(spark, path).collect()}
    assert got == model


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.lists(st.dictionaries(st.integers(0, 5), st.integers(0, 3), min_size=1, max_size=4), min_size=2, max_size=3))
def test_upsert_moves_rows_between_partitions(spark, batches):
    path = scratch_path(spark, "property")
    model: dict[int, int] = {}
    for b in [{1: 1}, {1: 2}, *batches]:
        upsert(spark, spark.createDataFrame([(k, part, "v") for k, part in b.items()], SCHEMA), path, ["k"], "part")
        model.update(b)
    assert sorted((r["k"], r["part"]) for r in read_table(spark, path).where("k is not null").collect()) == sorted(model.items())


def test_new_keys_leave_stored_files_alone(spark):
    """Only partitions with a replaced row are rewritten, so adding to a large partition stays cheap."""
    path = scratch_path(spark, "property")
    files = lambda: set(read_table(spark, path).inputFiles())
    put = lambda *rows: upsert(spark, spark.createDataFrame(rows, SCHEMA), path, ["k"], "part", key_partitioned=True)
    put((1, 1, "a"), (2, 2, "a"))
    first = files()
    put((3, 1, "b"), (4, None, "b"))
    assert first < files()
    put((1, 1, "c"), (6, 2, "c"), (5, None, "c"))
    assert len(first & files()) == 1  # the file of partition 2
    assert {r["k"]: r["v"] for r in read_table(spark, path).collect()} == {1: "c", 2: "a", 3: "b", 4: "b", 5: "c", 6: "c"}


def test_first_load_sends_no_keys_to_the_driver(spark):
    """Nothing is stored yet, so the rows are written without a join that would collect all their keys."""
    context, group = spark.sparkContext, "first-load"
    rows = spark.range(2000).selectExpr("id as k", "id % 4 as part", "'a' as v")
    jobs = lambda: len(context.statusTracker().getJobIdsForGroup(group))
    try:
        context.setJobGroup(group, group)
        replace_partitions(rows, scratch_path(spark, "property"), "part")
        plain = jobs()
        path = scratch_path(spark, "property")
        upsert(spark, rows, path, ["k"], "part", checked=True, key_partitioned=True, touched=[0, 1, 2, 3])
        assert jobs() == 2 * plain
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert read_table(spark, path).count() == 2000


def test_upsert_rejects_duplicate_and_null_keys(spark):
    path = scratch_path(spark, "property")
    for rows in ([(1, 1, "a"), (1, 1, "b")], [(None, 1, "a")]):
        try:
            upsert(spark, spark.createDataFrame(rows, SCHEMA), path, ["k"], "part")
        except SourceKeyError:
            pass
        else:
            raise AssertionError("bad keys were merged")
    assert read_table(spark, path) is None  # nothing was written


def test_column_upsert_updates_only_named_columns(spark):
    target = spark.createDataFrame(
        [(1, "old", 5, None, None), (2, "keep", 7, None, None)],
        "k bigint, name string, score int, created_date string, updated_date string",
    )
    source = spark.createDataFrame([(1, "new", None), (3, "fresh", 9)], "k bigint, name string, score int")
    out = {r["k"]: r for r in merge_columns(target, source, ["k"], ["score"], F.lit("now")).collect()}
    assert (out[1]["name"], out[1]["score"], out[1]["updated_date"]) == ("old", None, "now")  # NULL overwrites
    assert (out[2]["name"], out[2]["score"], out[2]["updated_date"]) == ("keep", 7, None)
    assert (out[3]["name"], out[3]["score"], out[3]["created_date"], out[3]["updated_date"]) == ("fresh", 9, "now", None)


def test_partitioned_write_makes_few_files(spark, scratch):
    rows = spark.range(0, 4000, numPartitions=40).selectExpr("id", "id % 5 as part")
    overwrite_table(rows, f"{scratch}/table", "part")
    assert len(spark.read.parquet(f"{scratch}/table").inputFiles()) <= 10
    replace_partitions(rows.where("part < 2"), f"{scratch}/table", "part")
    assert len(spark.read.parquet(f"{scratch}/table").inputFiles()) <= 10
    assert spark.read.parquet(f"{scratch}/table").count() == 4000
