"""Streaming jobs. Each ``*_stream`` function starts a query and returns it.

The sinks are ``foreachBatch`` functions writing keyed tables of a :class:`Warehouse` (or tables
beside it): a micro-batch may hold several deliveries (after a pause or on first start), so each
sink applies them one by one in date order, exactly as the batch jobs would.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.tables import Staging, gathered, read_table, replace_partitions, upsert
from pitwall.operators.versions import first_per_key
from pitwall.plans import audit as aud
from pitwall.plans import warehouse as W
from pitwall.sources.readers import FeedStore, FrameStore


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(stream: DataFrame, sink, checkpoint: str, once: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _dates(batch: DataFrame) -> list[str]:
    """Delivery dates present in one micro-batch, oldest first (a handful per batch)."""
    return sorted(r[0] for r in batch.select("file_date").distinct().collect() if r[0] is not None)


# ---- results -----------------------------------------------------------------------------------

def ingest_results_stream(
    spark: SparkSession, store: FeedStore, wh: W.Warehouse, checkpoint: str, data_source: str = "",
    load_time: _dt.datetime | None = None, once: bool = True,
) -> StreamingQuery:
    """Keep processed results current as results deliveries arrive (ingest rules per delivery)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            frames = FrameStore({"results": batch})
            for d in _dates(batch):
                W.ingest_fact(wh, frames, "results", d, data_source, load_time)
        finally:
            batch.unpersist()

    return _start(store.read_stream(spark, "results"), sink, checkpoint, once)


# ---- live timing board ---------------------------------------------------------------------------

BOARD_SCHEMA = T.StructType([
    T.StructField("race_id", T.LongType()), T.StructField("driver_id", T.LongType()),
    T.StructField("last_lap", T.IntegerType()), T.StructField("position", T.IntegerType()),
    T.StructField("milliseconds", T.IntegerType()), T.StructField("laps_received", T.LongType()),
])
BOARD_KEY = ["race_id", "driver_id"]


def _board_with(board: DataFrame, news: DataFrame, keys: list[str]) -> DataFrame:
    """The later of both last laps, and every lap number that either has."""
    both = board.unionByName(news).groupBy(*keys, "race_group")
    return both.agg(F.max("last").alias("last"), F.array_distinct(F.flatten(F.collect_list("laps"))).alias("laps")).select(*board.columns)


def live_positions_stream(
    spark: SparkSession, store: FeedStore, board_path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Live timing board: latest lap and position per race and driver, updated as laps arrive.

    The board itself holds what later laps need: the row of the highest lap (from the newest delivery
    that has it) and every lap number received. A batch that is run again changes nothing.
    """
    laps = store.read_stream(spark, "lap_times").where(
        F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("lap").isNotNull()
    ).select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position", "milliseconds", "file_date")

    def sink(batch: DataFrame, batch_id: int) -> None:
        news = batch.groupBy(*BOARD_KEY).agg(
            F.max(F.struct("lap", "file_date", "position", "milliseconds")).alias("last"), F.collect_set("lap").alias("laps"))
        upsert(spark, news.withColumn("race_group", W.race_group()), board_path, BOARD_KEY, "race_group", merge=_board_with,
               key_partitioned=True)

    return _start(laps, sink, checkpoint, once)


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    df = read_table(spark, board_path)
    if df is None:
        return spark.createDataFrame([], BOARD_SCHEMA)
    return df.select(*BOARD_KEY, F.col("last.lap").alias("last_lap"), "last.position", "last.milliseconds",
                     F.size("laps").cast("bigint").alias("laps_received"))


# ---- first-seen lap rows -------------------------------------------------------------------------

PASSED_COLUMNS = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "first_file_date"]


def dedup_lap_times_stream(
    spark: SparkSession, store: FeedStore, out_path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Pass each (race, driver, lap) on once, as first received; later rows of the key drop.

    The output table is the set of keys already passed: each micro-batch keeps its earliest row
    per key and appends those whose key is not in the table yet. Replaying a batch appends
    nothing twice.
    """
    laps = store.read_stream(spark, "lap_times")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("lap").isNotNull())
        rows = rows.select(
            F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position",
            F.nullif(F.col("time"), F.lit("\\N")).alias("time"), "milliseconds",
            F.col("file_date").alias("first_file_date"),
        )
        first = first_per_key(rows, ["race_id", "driver_id", "lap"], [F.col("first_file_date")])
        passed = read_table(spark, out_path)
        if passed is not None:
            first = first.join(passed.select("race_id", "driver_id", "lap"), ["race_id", "driver_id", "lap"], "left_anti")
        gathered(first.withColumn("race_group", W.race_group()), "race_group").write.mode("append").partitionBy(
            "race_group").parquet(out_path)

    return _start(laps, sink, checkpoint, once)


def read_passed_laps(spark: SparkSession, out_path: str) -> DataFrame:
    df = read_table(spark, out_path)
    if df is None:
        return spark.createDataFrame([], "race_id bigint, driver_id bigint, lap int, position int, time string, "
                                         "milliseconds int, first_file_date string")
    return df.select(*PASSED_COLUMNS)


# ---- standings -----------------------------------------------------------------------------------

def _delivery_marks(spark: SparkSession, store: FeedStore, names) -> DataFrame:
    marks = [store.read_stream(spark, n).select(F.lit(n).alias("feed"), "file_date") for n in names]
    out = marks[0]
    for m in marks[1:]:
        out = out.unionByName(m)
    return out


STANDINGS_FEEDS = ("circuits", "races", "constructors", "drivers", "results")


def driver_standings_stream(
    spark: SparkSession, store: FeedStore, wh: W.Warehouse, checkpoint: str,
    load_time: _dt.datetime | None = None, once: bool = True,
) -> StreamingQuery:
    """Keep season driver standings current as deliveries arrive.

    The stream carries which feeds each delivery holds; for every delivery, in date order, the
    sink loads those feeds, refreshes the race report and replaces the touched seasons.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        present: dict[str, set] = {}
        for r in batch.select("file_date", "feed").distinct().collect():
            present.setdefault(r["file_date"], set()).add(r["feed"])
        for d, found in sorted(present.items()):
            feeds = [n for n in STANDINGS_FEEDS if n in found]
            W.ingest_batch(wh, store, d, feeds=feeds, load_time=load_time, checked=True)
            if "results" in feeds:
                W.refresh_standings(wh, d, "driver_standings", W.refresh_race_results(wh, d, load_time))

    return _start(_delivery_marks(spark, store, STANDINGS_FEEDS), sink, checkpoint, once)


# ---- late rows -----------------------------------------------------------------------------------

LATE_FEEDS = ("results", "pit_stops", "lap_times", "qualifying")


def late_row_alerts_stream(
    spark: SparkSession, store: FeedStore, root: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Alert on fact rows that arrive after their race's due delivery.

    Per micro-batch the sink records fact row counts per (feed, race, delivery), the delivery
    dates seen and the newest races snapshot, then appends the batch's late rows, judged by the
    snapshot known so far, to an alert log. :func:`late_rows` judges all arrivals by the newest
    snapshot of the whole stream.
    """
    facts = [
        store.read_stream(spark, n).select(
            F.lit(n).alias("feed"), F.col("raceId").alias("race_id"), "file_date", F.lit(None).cast("string").alias("date")
        )
        for n in LATE_FEEDS
    ]
    races = store.read_stream(spark, "races").select(
        F.lit("races").alias("feed"), F.col("raceId").alias("race_id"), "file_date", "date"
    )
    stream = facts[0]
    for f in facts[1:] + [races]:
        stream = stream.unionByName(f)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Everything is kept by batch, so a batch that is run again replaces its own rows.
        number = F.lit(batch_id).alias("batch_id")
        counted = batch.where("feed != 'races' and race_id is not null").groupBy("feed", "race_id", "file_date")
        replace_partitions(counted.agg(F.count(F.lit(1)).alias("rows")).select("*", number), f"{root}/arrivals", "batch_id")
        replace_partitions(batch.select("file_date").distinct().select("*", number), f"{root}/deliveries", "batch_id")
        race_rows = batch.where(F.col("feed") == "races")
        newest = race_rows.agg(F.max("file_date")).first()[0]
        current = read_table(spark, f"{root}/races")
        current_date = current.agg(F.max("file_date")).first()[0] if current is not None else None
        if newest is not None and (current_date is None or newest >= current_date):
            snap = race_rows.where(F.col("file_date") == newest).select("race_id", "date", "file_date")
            snap.write.mode("overwrite").parquet(f"{root}/races")
        if newest is not None or current is not None:
            own = spark.read.parquet(f"{root}/arrivals").where(F.col("batch_id") == batch_id).drop("batch_id")
            replace_partitions(_judge(spark, root, own).select("*", number), f"{root}/alerts", "batch_id")

    return _start(stream, sink, checkpoint, once)


def _judge(spark: SparkSession, root: str, arrivals: DataFrame) -> DataFrame:
    races = spark.read.parquet(f"{root}/races")
    due = aud.due_dates(races, spark.read.parquet(f"{root}/deliveries").select("file_date").distinct())
    late = arrivals.where(F.col("race_id").isNotNull()).join(due, "race_id").where(F.col("file_date") > F.col("due_date"))
    return late.select("feed", "race_id", "file_date", "due_date", "rows")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Late rows of everything the alert stream has seen, judged by its newest races snapshot."""
    arrivals = spark.read.parquet(f"{root}/arrivals").groupBy("feed", "race_id", "file_date").agg(F.sum("rows").alias("rows"))
    return _judge(spark, root, arrivals)


# ---- pit stops and their laps --------------------------------------------------------------------

#: A stop and its lap may come in deliveries so many days apart.
MATCH_DAYS = 21
STOP_COLUMNS = ["race_id", "driver_id", "stop", "lap", "stop_ms", "stop_file_date"]


def _stops(stops: DataFrame) -> DataFrame:
    return stops.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col("stop").cast("string").alias("stop"),
                        "lap", F.col("milliseconds").alias("stop_ms"), F.col("file_date").alias("stop_file_date"))


def pit_stop_laps_stream(
    spark: SparkSession, store: FeedStore, out_path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Match pit stops with the laps they were made on, whichever feed brings its row first.

    Rows wait beside the stream's progress in ``checkpoint`` until the other feed is ``MATCH_DAYS`` past them;
    a stop that is still alone then is passed on without a lap. Both feeds must come in date order, give or
    take a day.
    """
    stops = _stops(store.stream(spark, "pit_stops")).select(
        F.lit(True).alias("is_stop"), "race_id", "driver_id", "lap", "stop", F.col("stop_ms").alias("ms"), F.col("stop_file_date").alias("file_date"))
    laps = store.stream(spark, "lap_times").where("raceId is not null and driverId is not null and lap is not null").select(
        F.lit(False), "raceId", "driverId", "lap", F.lit(None).cast("string"), "milliseconds", "file_date")

    def waiting(batch_id: int) -> str:
        # Two folders in turn: a batch that is run again finds what the one before it left.
        return f"{checkpoint}/waiting/{batch_id % 2}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        with Staging(spark) as staging:
            rows = staging.put(batch, "stops-and-laps").withColumns({"is_new": F.lit(True), "met": F.lit(False)})
            before = read_table(spark, waiting(batch_id - 1)) if batch_id else None
            if before is not None:
                rows = rows.unionByName(before.withColumn("is_new", F.lit(False)))
            newest = {r["is_stop"]: r["day"] for r in rows.groupBy("is_stop").agg(F.max("file_date").alias("day")).collect()}
            stop = rows.where("is_stop").select(
                "race_id", "driver_id", "stop", "lap", F.col("ms").alias("stop_ms"), F.col("file_date").alias("stop_file_date"), "met",
                F.col("is_new").alias("new_stop"))
            lap = rows.where("not is_stop").select(
                F.col("race_id").alias("lap_race"), F.col("driver_id").alias("lap_driver"), F.col("lap").alias("lap_number"),
                F.col("ms").alias("lap_ms"), F.col("file_date").alias("lap_file_date"), F.col("is_new").alias("new_lap"))
            found = staging.put(stop.join(lap, F.expr(
                "race_id = lap_race and driver_id = lap_driver and lap = lap_number and (new_stop or new_lap) "
                f"and abs(datediff(stop_file_date, lap_file_date)) <= {MATCH_DAYS}"), "left"), "stops-with-laps")
            alone = F.col("lap_file_date").isNull()
            over = ~_may_meet("stop_file_date", newest.get(False))
            passed = found.where(~alone | (over & ~F.col("met"))).select(*STOP_COLUMNS, "lap_ms", "lap_file_date").distinct()
            # Kept by batch, so a batch that is run again replaces its own rows.
            replace_partitions(passed.withColumn("batch_id", F.lit(batch_id)), out_path, "batch_id")
            stops_left = found.where(~over).groupBy(*STOP_COLUMNS).agg(F.max(F.col("met") | ~alone).alias("met")).select(
                F.lit(True).alias("is_stop"), "race_id", "driver_id", "lap", "stop", F.col("stop_ms").alias("ms"),
                F.col("stop_file_date").alias("file_date"), "met")
            laps_left = rows.where(~F.col("is_stop") & _may_meet("file_date", newest.get(True))).drop("is_new")
            stops_left.unionByName(laps_left).write.mode("overwrite").parquet(waiting(batch_id))

    return _start(stops.union(laps), sink, checkpoint, once)


def _may_meet(column: str, newest: str | None) -> Column:
    """Whether rows of that day may still find a partner when the other feed has come to ``newest``."""
    if newest is None:
        return F.col(column).isNotNull()
    return F.coalesce(F.datediff(F.lit(newest), F.col(column)) <= MATCH_DAYS + 1, F.lit(False))


def read_pit_stop_laps(spark: SparkSession, store: FeedStore, out_path: str) -> DataFrame:
    """Each stop with each of its laps once; stops that wait for a lap, or never got one, have none."""
    stops = _stops(store.read(spark, "pit_stops")).distinct()
    columns = "race_id bigint, driver_id bigint, stop string, lap int, stop_ms int, stop_file_date string, lap_ms int, lap_file_date string"
    passed = read_table(spark, out_path)
    passed = spark.createDataFrame([], columns) if passed is None else passed.drop("batch_id").distinct()
    done = passed.select(*[F.col(c).alias(f"done_{c}") for c in STOP_COLUMNS])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"done_{c}")) for c in STOP_COLUMNS])
    waiting = stops.join(done, same, "left_anti").select("*", F.lit(None).cast("int").alias("lap_ms"), F.lit(None).cast("string").alias("lap_file_date"))
    return passed.unionByName(waiting).select("race_id", "driver_id", "stop", "lap", "stop_ms", "lap_ms", "stop_file_date", "lap_file_date")


# Reference SQL (DuckDB) over the raw feed views for the final state of three streams.
PIT_STOP_LAPS_SQL = f"""
SELECT DISTINCT s.raceId AS race_id, s.driverId AS driver_id, CAST(s.stop AS VARCHAR) AS stop, s.lap, s.milliseconds AS stop_ms,
       l.milliseconds AS lap_ms, s.file_date AS stop_file_date, l.file_date AS lap_file_date
FROM pit_stops s LEFT JOIN lap_times l ON l.raceId = s.raceId AND l.driverId = s.driverId AND l.lap = s.lap
  AND abs(date_diff('day', CAST(s.file_date AS DATE), CAST(l.file_date AS DATE))) <= {MATCH_DAYS}
"""

LIVE_POSITIONS_SQL = r"""
WITH l AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds, file_date FROM lap_times
           WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL),
     n AS (SELECT raceId, driverId, count(DISTINCT lap) AS laps_received FROM l GROUP BY ALL)
SELECT b.raceId AS race_id, b.driverId AS driver_id, b.lap AS last_lap, b.position, b.milliseconds, n.laps_received
FROM (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY lap DESC, file_date DESC) = 1) b
JOIN n USING (raceId, driverId)
"""

DEDUP_LAP_TIMES_SQL = r"""
SELECT raceId AS race_id, driverId AS driver_id, lap, position, NULLIF(time, '\N') AS time, milliseconds,
       file_date AS first_file_date
FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date) = 1
"""


__all__ = [
    "dedup_lap_times_stream",
    "driver_standings_stream",
    "ingest_results_stream",
    "late_row_alerts_stream",
    "late_rows",
    "live_positions_stream",
    "pit_stop_laps_stream",
    "read_board",
    "read_passed_laps",
    "read_pit_stop_laps",
    "run_to_end",
]
