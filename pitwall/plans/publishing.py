"""Reports as text files per season, for tools that cannot read the warehouse.

``<folder>/<report>/season=<year>/`` holds one season's rows as CSV in UTF-8 with a header line. Every
text is quoted, quotes inside it are doubled and backslashes mean nothing; an empty field without quotes
is NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.tables import gathered

FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: While reading, stands for a field without quotes, so that it differs from an empty text.
NO_VALUE = "\x01no value\x01"


class PublishError(RuntimeError):
    """The files read back differ from the rows they were written from."""


def write_seasons(rows: DataFrame, path: str) -> None:
    """Write each season of ``rows`` to its own folder, in place of the files of an earlier run."""
    seasons = gathered(rows.withColumn("season", F.col("race_year")), "season")
    (seasons.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season")
     .options(**FORMAT, nullValue="", emptyValue='""').csv(path))


def read_seasons(rows: DataFrame, path: str) -> DataFrame:
    """The rows in all season folders, typed like ``rows``."""
    reader = rows.sparkSession.read.schema(rows.schema).options(**FORMAT, multiLine=True, mode="FAILFAST")
    return reader.options(nullValue=NO_VALUE, emptyValue="").csv(path).select(*rows.columns)


def differing_rows(rows: DataFrame, published: DataFrame) -> DataFrame:
    """Distinct rows that one side holds more often than the other, with the difference in ``surplus``."""
    both = rows.withColumn("surplus", F.lit(1)).unionByName(published.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*rows.columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")


def publish_seasons(reports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Publish every report below ``folder`` and return the rows and points of each season.

    Raises :class:`PublishError` if what is read back differs in any row. That includes a season that an
    earlier run published and the report no longer has: its folder is left for its owner to remove.
    """
    published = []
    for name, rows in reports.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_seasons(rows, path)
        found = read_seasons(rows, path)
        wrong = differing_rows(rows, found).select("race_year", "surplus").first()
        if wrong:
            raise PublishError(f"{path}: season {wrong.race_year} differs from the stored {name}")
        points = "total_points" if "total_points" in rows.columns else "points"
        published.append(found.groupBy("race_year").agg(
            F.count("*").alias("rows"), F.sum(points).cast("bigint").alias("points")
        ).select(F.lit(name).alias("report"), "race_year", "rows", "points"))
    return reduce(DataFrame.unionByName, published)
