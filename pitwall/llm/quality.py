"""Document quality: counted rules and robust multivariate outliers.

Per language and source, a minimum-covariance-determinant estimate describes how documents usually
look; a document far from it by Mahalanobis distance is an outlier. The estimate starts from
medians and repeats concentration steps: keep the nearer half, take its mean and covariance,
measure again. A language and source with few documents is measured by its whole language, a rare
language by the whole corpus. Everything is a built-in column function or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
STEPS = 4
#: Fewest documents that describe a group; those of smaller groups are measured by the next wider one.
LEAST_DOCS = 50
#: Squared distance of an outlier: eight standard deviations, so that clean documents stay.
CUTOFF = 64.0
#: Words that a group's usual rate is worth against a document's own, so that short texts do not look odd by chance.
PRIOR_WORDS = 100
#: Smallest standard deviation in every direction; most documents agree exactly in some statistics.
FLOOR = 0.05
#: Median of a chi-squared variable with as many degrees of freedom as there are statistics.
MEDIAN_DISTANCE = 2.366
VECTOR = ["x0", "x1", "x2"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """(row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for every document.

    Words lie between ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` words in runs of five words that the text holds more than
    once. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    first = docs.select(F.struct("*").alias("row"), text.alias("text"), F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"))
    n = F.size("words")
    runs = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))))
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACE_CHARACTERS, "") != "")
    counted = first.select(
        "row", n.cast("long").alias("n_words"), F.length(F.translate("text", SPACE_CHARACTERS, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.coalesce(runs, F.array().cast("array<long>")).alias("runs"))
    repeats = F.when(F.size(F.array_distinct("runs")) == F.size("runs"), F.lit(0)).otherwise(_covered(F.col("runs")))
    dup_lines = F.size("lines") - F.size(F.array_distinct("lines"))
    return counted.select("row", "n_words", "word_chars", "n_symbols", dup_lines.cast("long").alias("n_dup_lines"), repeats.cast("long").alias("n_repeat_words"))


def _covered(runs: Column) -> Column:
    """Words inside runs that occur more than once, from the hash of the run at every word."""
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    start = F.struct(F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i"), F.array().cast("array<int>").alias("found"))
    # Sorted by hash, a repeated run stands next to its equal; the first of them is added with the second.
    found = F.aggregate(F.array(placed), start, lambda _, p: F.struct(
        F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i"),
        F.transform(F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]).eqNullSafe(True) | (F.get(p, k + 1)["h"] == x["h"]).eqNullSafe(True)), lambda x: x["i"]).alias("found")))
    at = F.array_sort(found["found"])
    total = F.aggregate(at, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")))
    return total["n"]


def _distance(mean: str = "m", factor: str = "l") -> Column:
    """Squared Mahalanobis distance, by solving with the Cholesky factor of the covariance."""
    solved: list[Column] = []
    for i, x in enumerate(VECTOR):
        rest = F.col(x) - F.col(f"{mean}{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"{factor}{i}{j}") * z
        solved.append(rest / F.col(f"{factor}{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _groups(passed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each (lang, source) the ``part`` that judges it, and all parts that its documents describe."""
    wider = [F.struct(F.lit(0).alias("level"), "lang", "source"), F.struct(F.lit(1).alias("level"), "lang"), F.struct(F.lit(2).alias("level"))]
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    parts = staged(sizes.select("lang", "source", "n", F.posexplode(F.array(*map(F.to_json, wider))).alias("level", "part")), "quality-groups")
    large = parts.groupBy("part").agg(F.sum("n").alias("docs")).where(F.col("docs") >= LEAST_DOCS).select("part")
    judges = parts.join(large, "part").groupBy("lang", "source").agg(F.min(F.struct("level", "part")).alias("own")).select("lang", "source", F.col("own.part").alias("part"))
    judges = staged(judges, "quality-groups")
    return judges, parts.join(judges.select("part").distinct(), "part", "left_semi").select("lang", "source", "part")


def _placed(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    same = rows["lang"].eqNullSafe(groups["lang"]) & rows["source"].eqNullSafe(groups["source"])
    return rows.join(groups, same, how).select(rows["*"], groups["part"])


def _shape(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group."""
    size = range(len(VECTOR))
    sums = [F.avg(x).alias(f"m{i}") for i, x in enumerate(VECTOR)]
    sums += [F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i in size for j in range(i + 1)]
    fit = rows.groupBy("part").agg(*sums)
    for i in size:
        for j in range(i + 1):
            value = F.col(f"c{i}{j}")
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + FLOOR**2) if i == j else value / F.col(f"l{j}{j}")
            fit = fit.withColumn(f"l{i}{j}", value)
    return fit.select("part", *(f"m{i}" for i in size), *(f"l{i}{j}" for i in size for j in range(i + 1)))


def _with(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "part")


def _half(measured: DataFrame) -> DataFrame:
    return measured.groupBy("part").agg(F.percentile_approx("d", 0.5).alias("half"))


def concentrated_shapes(rows: DataFrame) -> DataFrame:
    """Centre, scale and median distance of the usual documents of each group."""
    centre = rows.groupBy("part").agg(*(F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(VECTOR)))
    near = sum((F.abs(F.col(x) - F.col(f"m{i}")) for i, x in enumerate(VECTOR)), F.lit(0.0))
    measured = _with(rows, centre).withColumn("d", near)
    half = _half(measured)
    for _ in range(STEPS):
        shape = staged(_shape(_with(measured.select("part", *VECTOR, "d"), half).where("d <= half")), "quality-shapes")
        measured = _with(rows, shape).withColumn("d", _distance())
        half = _half(measured)
    return staged(_with(shape, half), "quality-shapes")


def judge_quality(docs: DataFrame) -> DataFrame:
    """(row, counts, base_failed, distance, kept) for every document.

    Texts of fewer than ten words, or with over a fifth of their words in repeated runs, fail the
    base rules. Of the others, those far from the usual documents of their language and source are
    not kept. A null language or source is a group of its own. Groups of fewer than LEAST_DOCS
    documents are measured by their language, or by all documents where that has too few as well;
    only a corpus of fewer has no distances.
    """
    counted = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = staged(counted.select(F.col("row.doc_id").alias("doc_id"), F.col("row.lang").alias("lang"), F.col("row.source").alias("source"),
                                  "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed")), "quality-counts")
    passed = stats.where("not base_failed")
    judges, described = _groups(passed)
    members = _placed(passed, described, "inner")
    usual = members.groupBy("part").agg(F.percentile_approx(F.col("word_chars") / F.col("n_words"), 0.5).alias("usual_length"))
    known = F.col("n_words") + PRIOR_WORDS
    vector = [F.log("n_words"), 10 * F.log((F.col("word_chars") + PRIOR_WORDS * F.col("usual_length")) / known), F.sqrt(F.col("n_symbols") / known)]
    rows = staged(_with(members, usual).select("part", *(v.alias(x) for v, x in zip(vector, VECTOR))), "quality-vectors")
    shapes = _with(usual, concentrated_shapes(rows))
    placed = _placed(stats, judges, "left").join(shapes, "part", "left")
    for v, x in zip(vector, VECTOR):
        placed = placed.withColumn(x, v)
    scale = F.greatest(F.col("half") / MEDIAN_DISTANCE, F.lit(1.0))
    distance = F.when(~F.col("base_failed"), _distance() / scale)
    return placed.withColumn("distance", distance).withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
