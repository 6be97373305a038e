"""Readers for the two delivery layouts.

Raw text is read with every leaf typed as STRING, the provider's missing marker ``\\N`` is turned
into NULL, and only then is each field cast to its declared type with ``try_cast``. Reading typed
directly would flag a valid non-finisher row (``"position": "\\N"``) as corrupt and lose it.
A value that does not parse becomes NULL and the row survives (permissive reading).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import missing_to_null
from pitwall.sources.feeds import FEEDS, Feed, feed as lookup_feed


def _as_text(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in dtype.fields])
    return T.StringType()


def text_schema(fd: Feed) -> T.StructType:
    """The feed's declared schema with every leaf typed as STRING."""
    return _as_text(fd.fields)


def _typed(col: Column, dtype: T.DataType, stored: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return F.struct(*[_typed(col.getField(f.name), f.dataType, stored[f.name].dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.StringType):
        return missing_to_null(col)
    if stored == dtype:  # a plain column keeps filters on it in the scan
        return col
    return missing_to_null(col.cast("string")).try_cast(dtype)


def declared_columns(fd: Feed, stored: T.StructType) -> list[Column]:
    """Columns that turn a feed frame of schema ``stored`` into the declared types, ``\\N`` as NULL."""
    return [_typed(F.col(f.name), f.dataType, stored[f.name].dataType).alias(f.name) for f in fd.fields.fields]


def _declared(name: str, raw: DataFrame) -> DataFrame:
    return raw.select(*declared_columns(lookup_feed(name), raw.schema), F.col("file_date").cast("string").alias("file_date"))


class FeedStore(ABC):
    """Where deliveries live. ``read`` returns declared fields plus ``file_date``."""

    @abstractmethod
    def read_raw(self, spark: SparkSession, name: str, file_date: str | None = None) -> DataFrame:
        """The feed's rows as stored (one delivery, or all when ``file_date`` is None)."""

    def read(self, spark: SparkSession, name: str, file_date: str | None = None) -> DataFrame:
        return _declared(name, self.read_raw(spark, name, file_date))

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """``read`` as a stream of files."""
        return _declared(name, self.read_stream(spark, name))

    def read_stream(self, spark: SparkSession, name: str) -> DataFrame:
        """The feed as a stream of files: every new file is picked up once, oldest first."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read as a stream")

    def delivered(self, spark: SparkSession) -> DataFrame:
        """One row (feed, file_date) for every feed that a delivery brought."""
        frames = [self.read_raw(spark, n).select(F.lit(n).alias("feed"), "file_date").distinct() for n in FEEDS]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def deliveries(self, spark: SparkSession, names: tuple[str, ...] | None = None) -> DataFrame:
        """Distinct delivery dates across the given feeds (default: all eight), one column."""
        frames = [self.read_raw(spark, n).select("file_date") for n in (names or tuple(FEEDS))]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.distinct()


class ParquetFeedStore(FeedStore):
    """One Parquet dataset per feed, ``<root>/<feed>.parquet``, every delivery in it.

    The delivery filter on ``file_date`` is pushed into the Parquet scan.
    """

    def __init__(self, root: str, suffix: str = ".parquet"):
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read_raw(self, spark: SparkSession, name: str, file_date: str | None = None) -> DataFrame:
        fd = lookup_feed(name)
        schema = T.StructType(fd.fields.fields + [T.StructField("file_date", T.StringType())])
        df = spark.read.schema(schema).parquet(self.path(name))
        return df if file_date is None else df.where(F.col("file_date") == F.lit(file_date))

    def read_stream(self, spark: SparkSession, name: str) -> DataFrame:
        fd = lookup_feed(name)
        schema = T.StructType(fd.fields.fields + [T.StructField("file_date", T.StringType())])
        # A one-name glob: the file source lists what it matches, a single file or a folder.
        return spark.readStream.schema(schema).parquet(f"{self.root}/{{{name}{self.suffix}}}")


class LandingFolder(FeedStore):
    """The provider's layout: ``<root>/<file_date>/<file>``.

    CSV files bind by position, JSON by name. Folder feeds (lap_times, qualifying) read every
    split in the folder as one table and keep duplicates. Without a date, all deliveries are read
    in one scan and ``file_date`` comes from each file's folder name. A feed that a delivery, or
    every delivery, came without has no rows.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _reader(self, spark: SparkSession, fd: Feed):
        reader = spark.read.schema(text_schema(fd)).option("mode", "PERMISSIVE")
        if fd.layout == "csv_header":
            # Names may hold line breaks; these files are snapshots of a few thousand rows.
            return reader.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True).csv
        if fd.layout == "csv_folder":
            return reader.option("header", False).option("quote", '"').option("escape", '"').csv
        if fd.layout == "json_lines":
            return reader.json
        return reader.option("multiLine", True).json  # json_array, json_array_folder

    def read_raw(self, spark: SparkSession, name: str, file_date: str | None = None) -> DataFrame:
        fd = lookup_feed(name)
        folder = self.root + "/" + (file_date or "*")
        df = _found(lambda: self._reader(spark, fd)(f"{folder}/{fd.file}"))
        if df is None:
            return spark.createDataFrame([], T.StructType(text_schema(fd).fields + [T.StructField("file_date", T.StringType())]))
        return df.withColumn("file_date", F.lit(file_date) if file_date else _folder_date())

    def delivered(self, spark: SparkSession) -> DataFrame:
        """One row (feed, file_date) per feed with files, from their names alone."""
        out = spark.createDataFrame([], "feed string, file_date string")
        for name, fd in FEEDS.items():
            files = _found(lambda: spark.read.format("binaryFile").load(f"{self.root}/*/{fd.file}"))
            if files is not None:
                out = out.union(files.select(F.lit(name), F.regexp_extract("path", FOLDER_DATE, 1)))
        return out.distinct()

    def read_stream(self, spark: SparkSession, name: str) -> DataFrame:
        fd = lookup_feed(name)
        reader = spark.readStream.schema(text_schema(fd))
        if fd.layout.startswith("csv"):
            reader = reader.option("header", fd.layout == "csv_header").option("quote", '"').option("escape", '"')
            df = reader.csv(f"{self.root}/*/{fd.file}")
        else:
            df = reader.option("multiLine", fd.layout != "json_lines").json(f"{self.root}/*/{fd.file}")
        return df.withColumn("file_date", _folder_date())


#: A delivery's folder name within a file's path.
FOLDER_DATE = r".*/(\d{4}-\d{2}-\d{2})/"


def _folder_date():
    """The delivery date from the file's folder name, ``<root>/<yyyy-mm-dd>/...``."""
    return F.regexp_extract(F.col("_metadata.file_path"), FOLDER_DATE, 1)


def _found(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when its path names no file."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class FrameStore(FeedStore):
    """Feeds held as DataFrames (for example the rows of one streaming micro-batch)."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = frames

    def read_raw(self, spark: SparkSession, name: str, file_date: str | None = None) -> DataFrame:
        df = self.frames[name]
        return df if file_date is None else df.where(F.col("file_date") == F.lit(file_date))


class SelectedRows(FeedStore):
    """A view of another store: ``select`` gets each feed's name and rows and returns those to show."""

    def __init__(self, store: FeedStore, select: Callable[[str, DataFrame], DataFrame]):
        self.store = store
        self.select = select

    def read_raw(self, spark: SparkSession, name: str, file_date: str | None = None) -> DataFrame:
        return self.select(name, self.store.read_raw(spark, name, file_date))


class DeliveriesThrough(SelectedRows):
    """A view of another store holding only the deliveries dated on or before ``through``."""

    def __init__(self, store: FeedStore, through: str, inclusive: bool = True):
        bound = F.col("file_date") <= through if inclusive else F.col("file_date") < through
        super().__init__(store, lambda name, df: df.where(bound))
