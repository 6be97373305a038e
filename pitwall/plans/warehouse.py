"""The stored lakehouse: processed and presentation tables kept current delivery by delivery.

Layout below one root folder::

    <root>/processed/<feed>            the eight processed tables
    <root>/presentation/<report>       race_results, driver_standings, constructor_standings,
                                       calculated_race_results
    <root>/quarantine/<feed>           fact rows set aside for a NULL key field, per delivery
    <root>/deliveries/<feed>           with ``keep_deliveries``: every loaded delivery's rows, so
                                       that one can be taken back (:mod:`pitwall.plans.withdrawal`)

Facts are partitioned by ``race_group``, a range of race ids (a function of the key, so a
delivery's rows name the partitions they touch), races and the reports by season. Ranges widen
as ids grow (see :func:`race_group`), so a weekly delivery rewrites a few partitions and a table
of any size has at most some hundred.
Tables carry a few bookkeeping columns that :meth:`Warehouse.table` leaves out: the partition
column of facts, the driver id of the race report (its merge key) and the delivery that created
a score row (so that rerunning a delivery is not mistaken for a correction).
"""

from __future__ import annotations

import datetime as _dt
import logging
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import is_fractional
from pitwall.operators.tables import (
    PartitionsWritten,
    SourceKeyError,
    Staging,
    clear_partitions,
    ensure_table,
    merge_columns,
    overwrite_table,
    read_partitions,
    read_table,
    replace_partitions,
    touched_values,
    upsert,
)
from pitwall.operators.versions import first_per_key, marked_repeats
from pitwall.plans import reports as rep
from pitwall.plans.conform import conform, load_time_literal, processed_column_names
from pitwall.plans.history import FACT_KEYS, any_null
from pitwall.sources.feeds import DIMENSION_FEEDS, FACT_FEEDS, FEEDS, feed as lookup_feed
from pitwall.sources.readers import FeedStore, FrameStore, ParquetFeedStore

#: Race ids in the narrowest partitions, and partitions for each doubling of the ids after those.
RACE_GROUP_SIZE = 100
GROUPS_PER_DOUBLING = 16
PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")
DATE_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}$")


class MissingDeliveryError(ValueError):
    """A requested feed has no rows for the delivery; nothing was written."""


@dataclass
class FeedLoad:
    feed: str
    rows_read: int
    rows_loaded: int
    rows_quarantined: int
    fractional_points: int = 0


LOG = logging.getLogger(__name__)

LOAD_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
])


def validate_date(file_date: str) -> str:
    if not isinstance(file_date, str) or not DATE_PATTERN.match(file_date):
        raise ValueError(f"file_date must be YYYY-MM-DD, got {file_date!r}")
    _dt.date.fromisoformat(file_date)
    return file_date


def feed_schema(name: str) -> T.StructType:
    """A feed's declared fields and the delivery date."""
    return T.StructType(lookup_feed(name).fields.fields + [T.StructField("file_date", T.StringType())])


def race_group() -> F.Column:
    """The partition of a ``race_id``: a range of ids that is wider the higher the ids are.

    With ranges of one width, a table ten times as long has ten times the partitions, and every write
    and every listing of its files takes ten times as long.
    """
    narrow = F.floor(F.col("race_id") / F.lit(RACE_GROUP_SIZE)).cast("bigint")
    halvings = F.greatest(F.length(F.bin(F.abs(narrow))) - GROUPS_PER_DOUBLING.bit_length(), F.lit(0))
    return (halvings * GROUPS_PER_DOUBLING + F.call_function("shiftright", narrow, halvings)).cast("bigint")


@dataclass
class Warehouse:
    """Paths and stored schemas of one lakehouse root.

    ``race_group_size`` sets one width for all ranges of race ids that facts are partitioned by.
    """

    spark: SparkSession
    root: str
    race_group_size: int | None = None
    parallelism: int = 8  # feeds (or reports) of one delivery loaded at the same time
    keep_deliveries: bool = False
    _schemas: dict = field(default_factory=dict, repr=False)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def deliveries(self) -> ParquetFeedStore:
        """The rows of every delivery loaded so far."""
        return ParquetFeedStore(self.path("deliveries", ""), suffix="")

    def keep(self, rows: DataFrame, name: str) -> None:
        """Keep a delivery's rows of one feed, in place of those of an earlier run."""
        if self.keep_deliveries:
            replace_partitions(rows, self.path("deliveries", name), "file_date")

    def partition_column(self, layer: str, name: str) -> str | None:
        if layer == "processed":
            if name in FACT_FEEDS:
                return "race_group"
            return "race_year" if name == "races" else None
        return "race_year"

    def race_group(self) -> F.Column:
        if self.race_group_size is None:
            return race_group()
        return F.floor(F.col("race_id") / F.lit(self.race_group_size)).cast("bigint")

    def schema(self, layer: str, name: str) -> T.StructType:
        """Stored schema, derived by running the job's own plan over empty inputs."""
        key = (layer, name)
        if key not in self._schemas:
            self._schemas[key] = self._empty(layer, name).schema
        return self._schemas[key]

    def _empty(self, layer: str, name: str) -> DataFrame:
        spark = self.spark

        def raw(n):
            return spark.createDataFrame([], feed_schema(n))

        def processed(n):
            df = conform(raw(n), n)
            return df.withColumn("race_group", self.race_group()) if n in FACT_FEEDS else df

        if layer == "processed":
            return processed(name)
        wide = rep.wide_results(processed("results"), processed("races"), processed("circuits"),
                                processed("drivers"), processed("constructors"))
        if name == "race_results":
            return wide
        if name == "driver_standings":
            return rep.driver_standings(wide)
        if name == "constructor_standings":
            return rep.constructor_standings(wide)
        scored = rep.scored_results(processed("results"), processed("races"), processed("drivers"),
                                    processed("constructors"))
        return _score_rows(scored, None).select(
            *[c for c in rep.CALCULATED_COLUMNS if c not in ("created_date", "updated_date")],
            F.lit(None).cast("timestamp").alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date"),
            F.lit(None).cast("string").alias("created_by"),
        )

    def stored(self, layer: str, name: str) -> DataFrame:
        """The table with its bookkeeping columns (typed; empty when never written)."""
        df = read_table(self.spark, self.path(layer, name), self.schema(layer, name))
        return df if df is not None else self.spark.createDataFrame([], self.schema(layer, name))

    def table(self, layer: str, name: str) -> DataFrame:
        """The table as users see it: its own columns, in order."""
        df = self.stored(layer, name)
        if layer == "processed":
            return df.select(*processed_column_names(name))
        if name == "race_results":
            return df.select(*rep.RACE_RESULTS_COLUMNS)
        if name == "calculated_race_results":
            return df.select(*rep.CALCULATED_COLUMNS)
        return df.select(*self._empty(layer, name).columns)

    def reset(self) -> None:
        """Empty both layers: every table is overwritten with no rows (Spark's truncate)."""
        for name in FEEDS:
            self._truncate("processed", name)
        for name in PRESENTATION_TABLES:
            self._truncate("presentation", name)
        if self.keep_deliveries:
            nothing = FrameStore({n: self.spark.createDataFrame([], feed_schema(n)) for n in FEEDS})
            self.keep_all(nothing)

    def keep_all(self, store: FeedStore) -> None:
        """Keep the deliveries of ``store`` in place of all kept before."""
        for name in FEEDS:
            overwrite_table(store.read(self.spark, name), self.path("deliveries", name), "file_date")

    def _truncate(self, layer: str, name: str) -> None:
        empty = self.spark.createDataFrame([], self.schema(layer, name))
        overwrite_table(empty, self.path(layer, name), self.partition_column(layer, name))


def _score_rows(scored: DataFrame, file_date: str | None) -> DataFrame:
    return scored.select(
        *[c for c in rep.CALCULATED_COLUMNS if c not in ("created_date", "updated_date")],
        F.lit(file_date).cast("string").alias("created_by"),
    )


# ---- ingestion -------------------------------------------------------------------------------

def _concurrently(wh: Warehouse, tasks: list) -> list:
    """Run independent table jobs from driver threads (Spark schedules their jobs side by side);
    results keep the order of ``tasks`` and the first failure is raised."""
    if wh.parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(wh.parallelism, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _present(spark: SparkSession, store: FeedStore, file_date: str, feeds) -> set[str]:
    """Which of ``feeds`` have rows for the delivery (one small job over all of them)."""
    frames = [store.read_raw(spark, n, file_date).select(F.lit(n).alias("feed")).limit(1) for n in feeds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return {r[0] for r in out.collect()}


def ingest_snapshot(
    wh: Warehouse, store: FeedStore, name: str, file_date: str, data_source: str = "",
    load_time: _dt.datetime | None = None, checked: bool = False,
) -> FeedLoad:
    """Replace a dimension table with one delivery's snapshot (races partitioned by season)."""
    spark = wh.spark
    validate_date(file_date)
    if not checked and not _present(spark, store, file_date, [name]):
        raise MissingDeliveryError(f"{name} has no rows for delivery {file_date}")
    raw = store.read(spark, name, file_date)
    wh.keep(raw, name)
    rows = conform(raw, name, data_source, load_time)
    path = wh.path("processed", name)
    overwrite_table(rows, path, wh.partition_column("processed", name), tasks=spark.sparkContext.defaultParallelism)
    key = lookup_feed(name).key[0]
    counts = spark.read.schema(wh.schema("processed", name)).parquet(path).agg(
        F.count(F.lit(1)), F.countDistinct(key)
    ).first()
    return FeedLoad(name, counts[0], counts[1], 0)


def ingest_fact(
    wh: Warehouse, store: FeedStore, name: str, file_date: str, data_source: str = "",
    load_time: _dt.datetime | None = None,
) -> FeedLoad:
    """Upsert one delivery of a fact feed.

    Rows with a NULL key field go to the quarantine folder. Results keep the lowest result id
    per race and driver; the other feeds collapse exact repeats and fail, before writing, on two
    differing rows of one key. Fractional points become NULL and are counted.

    Jobs: one writes the deduplicated rows to staging while it counts the delivery (rows, NULL keys,
    fractional points), checks its keys and lists the touched partitions; then the upsert reads,
    merges, stages and publishes only those partitions.
    """
    spark = wh.spark
    validate_date(file_date)
    keys = list(FACT_KEYS[name])
    raw = store.read(spark, name, file_date)
    extra = [is_fractional(F.col("points")).alias("_fractional")] if name == "results" else []
    src = conform(raw, name, data_source, load_time, extra).withColumn("race_group", wh.race_group())
    counts = Observation(f"{name}-{file_date}-{uuid.uuid4().hex[:8]}")
    observed = src.observe(
        counts,
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null(keys)).alias("nulls"),
        (F.count_if("_fractional") if name == "results" else F.lit(0)).alias("fractional"),
    )
    clean = observed.where(~any_null(keys)).drop(*[c for c in ("_fractional",) if extra])
    repeats = None
    if name == "results":
        rows = first_per_key(clean, keys, [F.col("result_id")])
    else:
        repeats = Observation(f"repeats-{uuid.uuid4().hex[:12]}")
        payload = [c for c in processed_column_names(name) if c not in (*keys, "data_source", "file_date", "ingestion_date")]
        rows = marked_repeats(clean, keys, payload).observe(repeats, F.count_if("_differs").alias("differing")).where("not _repeat")
    schema = wh.schema("processed", name)
    written = PartitionsWritten("race_group")
    with Staging(spark) as staging:
        rows = staging.put(written.watch(rows.select(*schema.fieldNames())), f"{name}-rows")
        stats, loaded = counts.get, written.rows
        if repeats and repeats.get["differing"]:
            raise SourceKeyError(f"duplicate merge key {keys} in the rows to merge")
        if stats["fractional"]:
            LOG.warning("%s %s: %d results have fractional points, which are stored as NULL", name, file_date, stats["fractional"])
        wh.keep(raw, name)
        if stats["nulls"]:
            quarantine = conform(raw, name, data_source, load_time).where(any_null(keys))
            replace_partitions(quarantine, wh.path("quarantine", name), "file_date")
        if loaded:
            upsert(spark, rows, wh.path("processed", name), keys, "race_group", schema, checked=True,
                   key_partitioned=True, touched=written.values)
    return FeedLoad(name, stats["n"], loaded, stats["nulls"], stats["fractional"])


def ingest_batch(
    wh: Warehouse, store: FeedStore, file_date: str, data_source: str = "", feeds=None,
    load_time: _dt.datetime | None = None, checked: bool = False,
) -> DataFrame:
    """Load every requested feed of one delivery; checks first that each has rows for it (``checked``
    says that the caller knows).

    Dimension snapshots load first, then the four fact feeds. Returns one row per feed with
    rows read, keys loaded and rows quarantined.
    """
    spark = wh.spark
    validate_date(file_date)
    requested = list(feeds) if feeds else list(FEEDS)
    unknown = [f for f in requested if f not in FEEDS]
    if unknown or len(set(requested)) != len(requested):
        raise ValueError(f"bad feed list {requested}; feeds are {list(FEEDS)}")
    missing = set() if checked else set(requested) - _present(spark, store, file_date, requested)
    if missing:
        raise MissingDeliveryError(f"delivery {file_date} lacks {sorted(missing)}; nothing was written")
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc)
    # Feeds are independent tables (fact upserts read no dimension), so every requested feed's
    # jobs are submitted concurrently; the reports that join them run after the whole batch.
    dims = [n for n in DIMENSION_FEEDS if n in requested]
    facts = [n for n in FACT_FEEDS if n in requested]
    loads = _concurrently(
        wh,
        [lambda n=n: ingest_snapshot(wh, store, n, file_date, data_source, load_time, checked=True) for n in dims]
        + [lambda n=n: ingest_fact(wh, store, n, file_date, data_source, load_time) for n in facts],
    )
    return spark.createDataFrame(
        [(x.feed, x.rows_read, x.rows_loaded, x.rows_quarantined) for x in loads], LOAD_SCHEMA
    )


# ---- presentation ----------------------------------------------------------------------------

def _dims(wh: Warehouse, *names: str) -> list[DataFrame]:
    return [wh.table("processed", n) for n in names]


def _report_inputs(wh: Warehouse, file_date: str) -> list[DataFrame]:
    """The delivery's results and the dimensions, so that their files are looked up once for all reports."""
    batch = wh.table("processed", "results").where(F.col("file_date") == file_date)
    return [batch, *_dims(wh, "races", "circuits", "drivers", "constructors")]


def refresh_race_results(
    wh: Warehouse, file_date: str, load_time: _dt.datetime | None = None, inputs: list[DataFrame] | None = None
) -> list:
    """Upsert the delivery's results, joined to the current dimensions, into the race report; returns the
    seasons with changed rows."""
    batch, races, circuits, drivers, constructors = inputs or _report_inputs(wh, file_date)
    wide = rep.wide_results(batch, races, circuits, drivers, constructors, load_time)
    schema = wh.schema("presentation", "race_results")
    return upsert(wh.spark, wide.select(*schema.fieldNames()), wh.path("presentation", "race_results"),
                  ["race_id", "driver_id"], "race_year", schema)


def touched_seasons(wh: Warehouse, file_date: str) -> list:
    """Seasons of the race report that hold rows of the delivery."""
    return touched_values(wh.stored("presentation", "race_results").where(F.col("file_date") == file_date), "race_year")


def refresh_standings(wh: Warehouse, file_date: str, name: str, seasons: list | None = None) -> list:
    """Recompute whole every season the delivery touched (``seasons``, where they are known already) and
    replace those seasons."""
    seasons = touched_seasons(wh, file_date) if seasons is None else seasons
    if not seasons:
        return []
    rows = read_partitions(wh.spark, wh.path("presentation", "race_results"), "race_year", seasons,
                           wh.schema("presentation", "race_results"))
    if rows is None:
        return []
    build = rep.driver_standings if name == "driver_standings" else rep.constructor_standings
    replace_partitions(build(rows), wh.path("presentation", name), "race_year")
    return seasons


def refresh_calculated_race_results(
    wh: Warehouse, file_date: str, load_time: _dt.datetime | None = None, inputs: list[DataFrame] | None = None
) -> list:
    """Merge the delivery's top-ten finishes into the scores: insert new pairs, and on a match
    update place, score and ``updated_date`` only. Rows first inserted by this same delivery
    (a rerun) are re-inserted rather than counted as matches."""
    spark = wh.spark
    path = wh.path("presentation", "calculated_race_results")
    schema = wh.schema("presentation", "calculated_race_results")
    ensure_table(spark, path, schema, "race_year")
    batch, races, _, drivers, constructors = inputs or _report_inputs(wh, file_date)
    src = _score_rows(rep.scored_results(batch, races, drivers, constructors), file_date)
    stamp = load_time_literal(load_time)
    keys = ["driver_id", "race_id"]

    def merge(scope: DataFrame, source: DataFrame, keys_: list[str]) -> DataFrame:
        rerun = source.select(*keys_).withColumn("created_by", F.lit(file_date))
        kept = scope.join(rerun, [*keys_, "created_by"], "left_anti")
        return merge_columns(kept, source, keys_, ["position", "calculated_points"], stamp)

    return upsert(spark, src, path, keys, "race_year", schema, merge=merge)


def refresh_reports(wh: Warehouse, file_date: str, load_time: _dt.datetime | None = None) -> None:
    """The four reporting jobs of one delivery, in order.

    A delivery without result rows changes no report (the scores table is still created).
    """
    inputs = _report_inputs(wh, file_date)
    if not inputs[0].limit(1).collect():
        ensure_table(wh.spark, wh.path("presentation", "calculated_race_results"),
                     wh.schema("presentation", "calculated_race_results"), "race_year")
        return
    def report_and_standings():
        seasons = refresh_race_results(wh, file_date, load_time, inputs)
        _concurrently(wh, [lambda: refresh_standings(wh, file_date, "driver_standings", seasons),
                           lambda: refresh_standings(wh, file_date, "constructor_standings", seasons)])

    # The scores read only processed tables, so they refresh beside the race report.
    _concurrently(wh, [report_and_standings, lambda: refresh_calculated_race_results(wh, file_date, load_time, inputs)])


# ---- whole-history jobs --------------------------------------------------------------------

def delivery_feeds(spark: SparkSession, store: FeedStore) -> dict[str, list[str]]:
    """Feeds present in each delivery (one row per feed and delivery date, calendar-sized)."""
    plan: dict[str, list[str]] = {}
    for r in store.delivered(spark).collect():
        plan.setdefault(r["file_date"], []).append(r["feed"])
    return {d: [n for n in FEEDS if n in plan[d]] for d in sorted(plan)}


def table_counts(wh: Warehouse) -> DataFrame:
    rows = [(n, wh.table("processed", n).count()) for n in FEEDS]
    rows += [(n, wh.table("presentation", n).count()) for n in PRESENTATION_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, rows bigint")


def load_history(wh: Warehouse, store: FeedStore, load_time: _dt.datetime | None = None) -> DataFrame:
    """Reset both layers, then load every delivery in date order, refreshing the reports after
    each. Returns the final row count of all twelve tables."""
    wh.reset()
    for file_date, feeds in delivery_feeds(wh.spark, store).items():
        ingest_batch(wh, store, file_date, feeds=feeds, load_time=load_time, checked=True)
        refresh_reports(wh, file_date, load_time)
    return table_counts(wh)


LANDING_SCHEMA = T.StructType([T.StructField("file_date", T.StringType()), LOAD_SCHEMA["feed"], T.StructField("status", T.StringType()),
                               *LOAD_SCHEMA.fields[1:]])


def load_landing(wh: Warehouse, store: FeedStore, load_time: _dt.datetime | None = None) -> DataFrame:
    """Load every delivery of a landing folder from scratch, whatever it lacks.

    Like :func:`load_history`, but a feed that breaks its ingest rules in one delivery is left out of that
    delivery and the run goes on. Returns one row per delivery and feed: ``absent`` without files (or with
    files that hold no row), ``rejected`` when nothing of it was written, else ``loaded``, with the rows
    read, loaded and quarantined. A feed that no delivery has ends as an empty table.
    """
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc)
    wh.reset()

    def load(name: str, file_date: str) -> tuple:
        ingest = ingest_snapshot if name in DIMENSION_FEEDS else ingest_fact
        try:
            known = {"checked": True} if name in DIMENSION_FEEDS else {}
            done = ingest(wh, store, name, file_date, load_time=load_time, **known)
        except SourceKeyError as broken:
            LOG.warning("%s of delivery %s is left out: %s", name, file_date, broken)
            return file_date, name, "rejected", store.read_raw(wh.spark, name, file_date).count(), 0, 0
        return file_date, name, "loaded", done.rows_read, done.rows_loaded, done.rows_quarantined

    told = []
    for file_date, feeds in delivery_feeds(wh.spark, store).items():
        held = _present(wh.spark, store, file_date, feeds)
        told += [(file_date, n, "absent", 0, 0, 0) for n in FEEDS if n not in held]
        told += _concurrently(wh, [lambda n=n: load(n, file_date) for n in feeds if n in held])
        refresh_reports(wh, file_date, load_time)
    return wh.spark.createDataFrame(told, LANDING_SCHEMA)


def written_by(wh: Warehouse, file_date: str) -> dict[str, int]:
    """Rows each table holds from the delivery: what a stopped run already wrote."""
    found = {n: wh.table("processed", n).where(F.col("file_date") == file_date).count() for n in FEEDS}
    found["race_results"] = wh.table("presentation", "race_results").where(F.col("file_date") == file_date).count()
    found["calculated_race_results"] = (
        wh.stored("presentation", "calculated_race_results").where(F.col("created_by") == file_date).count()
    )
    return found


def rerun_delivery(wh: Warehouse, store: FeedStore, file_date: str, load_time: _dt.datetime | None = None) -> dict:
    """Load a delivery again after a stop or a completed run.

    Every step is keyed and idempotent: snapshots are overwritten, facts and the race report are
    upserted on their natural keys, standings seasons are replaced whole, and score rows the
    delivery itself inserted are re-inserted instead of being updated. Returns what the earlier
    run had written.
    """
    before = written_by(wh, file_date)
    feeds = delivery_feeds(wh.spark, store).get(file_date)
    if not feeds:
        raise MissingDeliveryError(f"no feed has rows for delivery {file_date}")
    ingest_batch(wh, store, file_date, feeds=feeds, load_time=load_time, checked=True)
    refresh_reports(wh, file_date, load_time)
    return before


def backfill(wh: Warehouse, store: FeedStore, load_time: _dt.datetime | None = None, tables=None) -> None:
    """Write the warehouse as loading every delivery of ``store`` in order would leave it, in
    one pass per table (see :mod:`pitwall.plans.history`). A new warehouse starts here and then
    continues delivery by delivery; ``tables`` limits the job to some of the twelve tables."""
    from pitwall.plans.history import current_table

    spark = wh.spark
    wanted = set(tables or (*FEEDS, *PRESENTATION_TABLES))
    if wh.keep_deliveries:
        wh.keep_all(store)
    for name in FEEDS:
        if name in wanted:
            df = current_table(spark, store, name, load_time)
            if name in FACT_FEEDS:
                df = df.withColumn("race_group", wh.race_group())
            overwrite_table(df.select(*wh.schema("processed", name).fieldNames()), wh.path("processed", name),
                            wh.partition_column("processed", name))
    with Staging(spark) as staging:
        if wanted & {"race_results", "driver_standings", "constructor_standings"}:
            report = staging.put(rep.race_results_history(spark, store, load_time, with_key=True), "backfill-report")
            if "race_results" in wanted:
                overwrite_table(report, wh.path("presentation", "race_results"), "race_year")
            for name, build in (("driver_standings", rep.driver_standings),
                                ("constructor_standings", rep.constructor_standings)):
                if name in wanted:
                    overwrite_table(build(report), wh.path("presentation", name), "race_year")
    if "calculated_race_results" in wanted:
        scores = rep.calculated_race_results_history(spark, store, load_time, with_origin=True)
        overwrite_table(scores.select(*wh.schema("presentation", "calculated_race_results").fieldNames()),
                        wh.path("presentation", "calculated_race_results"), "race_year")


def append_delivery(wh: Warehouse, store: FeedStore, file_date: str, load_time: _dt.datetime | None = None) -> int:
    """Append a delivery's results with no key check -- the reload step after
    :func:`drop_delivery_races` removed its races. Rows are conformed and deduplicated like an
    upsert's source; returns the number of rows appended."""
    keys = list(FACT_KEYS["results"])
    rows = conform(store.read(wh.spark, "results", file_date), "results", load_time=load_time)
    rows = first_per_key(rows.where(~any_null(keys)), keys, [F.col("result_id")]).withColumn("race_group", wh.race_group())
    with Staging(wh.spark) as staging:
        staged = staging.put(rows.select(*wh.schema("processed", "results").fieldNames()), "append")
        staged.write.mode("append").partitionBy("race_group").parquet(wh.path("processed", "results"))
        return staged.count()


def rebuild_reports(wh: Warehouse, load_time: _dt.datetime | None = None, names=("race_results", "calculated_race_results")) -> None:
    """Replace the race report and/or the scores whole from the current processed tables.

    Repairs what incremental merges leave behind by design: attributes changed after a row's
    last load, stale awarded points and rows of drivers demoted out of the top ten.
    """
    results, races, circuits, drivers, constructors = (
        wh.table("processed", n) for n in ("results", "races", "circuits", "drivers", "constructors")
    )
    with Staging(wh.spark) as staging:
        if "race_results" in names:
            wide = rep.wide_results(results, races, circuits, drivers, constructors, load_time)
            rows = staging.put(wide.select(*wh.schema("presentation", "race_results").fieldNames()), "rebuild")
            overwrite_table(rows, wh.path("presentation", "race_results"), "race_year")
        if "calculated_race_results" in names:
            scored = rep.scored_results(results, races, drivers, constructors)
            stamp = load_time_literal(load_time)
            rows = _score_rows(scored, None).select(
                *[c for c in rep.CALCULATED_COLUMNS if c not in ("created_date", "updated_date")],
                stamp.alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date"),
                F.lit(None).cast("string").alias("created_by"),
            )
            overwrite_table(staging.put(rows, "rebuild"), wh.path("presentation", "calculated_race_results"), "race_year")


def register_layers(wh: Warehouse, processed_db: str = "processed", presentation_db: str = "presentation") -> None:
    """Name the stored tables for SQL, one database per layer: ``presentation.driver_standings``.

    The names are views on the tables' folders. Each use looks up the files anew, so later loads show
    under the same names. A table without any rows yet has no files to look up; it shows as empty until
    the layers are named again.
    """
    spark = wh.spark
    for db, layer, names in ((processed_db, "processed", FEEDS), (presentation_db, "presentation", PRESENTATION_TABLES)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.root.rstrip('/')}/{layer}'")
        for name in names:
            path, columns = wh.path(layer, name), wh.table(layer, name).schema
            if read_table(spark, path) is not None:
                rows = f"SELECT {', '.join(f'`{c.name}`' for c in columns)} FROM parquet.`{path}`"
            else:
                nothing = ", ".join(f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in columns)
                rows = f"SELECT {nothing} WHERE false"
            spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {rows}")


def drop_delivery_races(wh: Warehouse, store: FeedStore, file_date: str) -> list:
    """Remove from processed results every race the delivery's results name, whichever
    delivery wrote the rows, so that the delivery can be reloaded by a plain append.

    Only the race groups holding a named race are rewritten; a group left empty is cleared.
    """
    spark = wh.spark
    named = store.read_raw(spark, "results", file_date).where(F.col("raceId").isNotNull()).select(
        F.col("raceId").alias("race_id")
    ).distinct()
    groups = touched_values(named.withColumn("race_group", wh.race_group()), "race_group")
    if not groups:
        return []
    path = wh.path("processed", "results")
    scope = wh.stored("processed", "results").where(F.col("race_group").isin(groups))
    with Staging(spark) as staging:
        kept = staging.put(scope.join(named, "race_id", "left_anti"), "drop-races")
        replace_partitions(kept, path, "race_group")
        clear_partitions(spark, path, "race_group", sorted(set(groups) - set(touched_values(kept, "race_group"))))
    return groups


__all__ = [
    "FeedLoad",
    "append_delivery",
    "backfill",
    "rebuild_reports",
    "register_layers",
    "MissingDeliveryError",
    "SourceKeyError",
    "Warehouse",
    "delivery_feeds",
    "drop_delivery_races",
    "ingest_batch",
    "ingest_fact",
    "ingest_snapshot",
    "load_history",
    "load_landing",
    "race_group",
    "refresh_calculated_race_results",
    "refresh_race_results",
    "refresh_reports",
    "refresh_standings",
    "rerun_delivery",
    "table_counts",
    "written_by",
]
