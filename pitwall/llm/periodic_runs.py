"""Stretches of a text that repeat the same words over and over.

A run with period ``q`` is a longest stretch in which words ``q`` apart are equal. All runs of many texts are
found together. For every period, pairs of places ``q`` apart are tested on a grid whose steps grow with the
period, so all grids together have about ``n log n`` places. Where the two words agree, the stretch is
extended both ways by asking how long the texts from both places stay equal.

That question is answered from a sample of the suffixes. A difference cover picks residues so that any two
places reach sampled places after the same few words. Those words are compared one by one; from there on, the
sorted sampled suffixes and a table of minima over their common lengths give the answer at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import small_batches
from pitwall.llm.words import SPACED_AS_IS, grouped, hash_texts, mix

#: Every difference modulo SPAN occurs between two members.
COVER = np.array([1, 5, 11, 24, 25, 27])
SPAN = 31
GRID = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


def _waits() -> np.ndarray:
    """Words until a place and another at a given distance are both sampled, by the first one's residue."""
    sampled = np.isin(np.arange(SPAN), COVER)
    place, distance, wait = np.ogrid[:SPAN, :SPAN, :SPAN]
    return np.argmax(sampled[(place + wait) % SPAN] & sampled[(place + distance + wait) % SPAN], axis=2)


WAITS = _waits()
CLASS = np.full(SPAN, -1)
CLASS[COVER] = np.arange(len(COVER))
FACTORS = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)


class CommonExtension:
    """How many words from two places on are equal.

    ``words`` ends with a value found nowhere else, at which every comparison stops.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        each = [np.arange(c, len(words), SPAN) for c in COVER]
        self.offsets = np.cumsum([0, *(len(e) for e in each)])
        places, padded = np.concatenate(each), np.append(words, np.zeros(SPAN, np.uint64))
        blocks = np.zeros(len(places), np.uint64)
        for i, factor in enumerate(FACTORS):
            blocks += padded[places + i] * factor
        # Suffixes are ordered by their first block, then by 2, 4, 8 blocks, until no two are alike.
        ranks = [np.unique(mix(blocks), return_inverse=True)[1]]
        size = len(places)
        while size and ranks[-1].max() < size - 1:
            ahead = np.zeros(size, np.int64)
            shift = 1 << (len(ranks) - 1)
            ahead[: max(size - shift, 0)] = ranks[-1][shift:] + 1
            ranks.append(np.unique(ranks[-1] * (size + 1) + ahead, return_inverse=True)[1])
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(size - 1, 0), np.int64)
        for level in range(len(ranks) - 2, -1, -1):
            inside = np.maximum(left, right) < size
            equal = inside.copy()
            equal[inside] = ranks[level][left[inside]] == ranks[level][right[inside]]
            for moved in (left, right, common):
                moved[equal] += 1 << level
        self.minima = [common]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            last, shift = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-shift], last[shift:]))

    def _equal_words(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from both places on, compared one by one, ``most`` at most."""
        length, going = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(going):
            at = length[going]
            going = going[self.words[a[going] + at] == self.words[b[going] + at]]
            length[going] += 1
            going = going[length[going] < most[going]]
        return length

    def _equal_blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal blocks from two sampled places on: the least common length between them in sorted order."""
        one, two = (self.rank[self.offsets[CLASS[x % SPAN]] + x // SPAN] for x in (a, b))
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        least = np.zeros(len(a), np.int64)
        for i in np.unique(level):
            here = level == i
            table = self.minima[i]
            least[here] = np.minimum(table[low[here]], table[high[here] - (1 << int(i))])
        return least

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wait = WAITS[a % SPAN, (b - a) % SPAN]
        length = self._equal_words(a, b, wait)
        synced = np.flatnonzero(length == wait)
        a, b = a[synced] + wait[synced], b[synced] + wait[synced]
        blocks = self._equal_blocks(a, b) * SPAN
        length[synced] += blocks + self._equal_words(a + blocks, b + blocks, np.full(len(a), SPAN))
        return length


def _grid(sizes: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) to test, about GRID at a time.

    In a run of ``repeats`` periods, ``repeats - 1`` periods' worth of places agree with the one a period
    later, so steps of that length hit every run.
    """
    periods = sizes // repeats
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (repeats - 1) * period
    points = (sizes[text] - period - 1) // step + 1
    total = np.cumsum(points)
    at = 0
    while at < len(text):
        end = max(int(np.searchsorted(total, (total[at - 1] if at else 0) + GRID)), at + 1)
        n = points[at:end]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(text[at:end], n), number * np.repeat(step[at:end], n), np.repeat(period[at:end], n)
        at = end


def find_runs(hashes: np.ndarray, bounds: np.ndarray, repeats: int = 4, min_words: int = 6) -> np.ndarray:
    """Rows of (text, start, length, period), sorted, for texts whose word hashes lie in a row."""
    sizes = np.diff(bounds)
    marks = mix(np.arange(len(bounds), dtype=np.uint64) + np.uint64(1 << 40))
    words = np.insert(hashes, bounds, marks)  # a value of its own before, between and after the texts
    first = bounds[:-1] + np.arange(1, len(bounds))
    found = []
    for text, place, period in _grid(sizes, repeats):
        place = place + first[text]
        agree = words[place] == words[place + period]
        found.append(np.stack([text[agree], place[agree], period[agree]]))
    text, place, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    if not len(text):
        return np.zeros((0, 4), np.int64)
    ahead = CommonExtension(words)(place, place + period)
    back = len(words) - place
    behind = CommonExtension(words[::-1])(back - period, back)
    start, length = place - behind - first[text], behind + ahead + period
    long = length >= np.maximum(repeats * period, min_words)
    runs = np.unique(np.stack([text, start, length, period], axis=1)[long], axis=0)
    # A run also repeats with every multiple of its period; the smallest comes first.
    return runs[np.append([True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]]


def _describe(repeats: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = batch.column("row"), batch.column("text").to_pylist()
            for i, j in grouped(texts):
                hashes, bounds = hash_texts(texts[i:j], SPACED_AS_IS)
                runs = find_runs(hashes, bounds, repeats, min_words)
                runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
                text, start, length, period = runs.T
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, bounds[text] + start + period, 1)
                np.add.at(change, bounds[text] + start + length, -1)
                keep = np.cumsum(change)[:-1] == 0
                kept = [b" ".join(compress((t or b"").split(), keep[a:b])) for t, a, b in zip(texts[i:j], bounds[:-1], bounds[1:])]
                fields = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(j - i + 1)), pa.int32()), fields)
                yield pa.record_batch([rows.slice(i, j - i), pa.array(np.diff(bounds)), lists, pa.array(kept, pa.binary())],
                                      names=["row", "n_words", "runs", "kept"])
    return run


def periodic_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6) -> DataFrame:
    """(row, n_words, runs, collapsed_text) for every row of ``docs``; ``row`` holds its columns.

    Words lie between ASCII white space and are compared as they are. ``runs`` lists (start, length, period) in words, by start and then
    period, for every stretch of at least ``repeats`` periods and ``min_words`` words. ``collapsed_text`` keeps
    the first period of each run and joins the words by single spaces. A null or empty text has no words
    and no runs, and its collapsed text is empty.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("binary").alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_words long, runs {RUNS}, kept binary"
    return rows.mapInArrow(_describe(repeats, min_words), schema).select(
        "row", "n_words", "runs", F.col("kept").cast("string").alias("collapsed_text"))


def runs_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the one with most repetitions, and digests of all runs and of what stays."""
    told = periodic_runs(docs.select("doc_id", "text"))
    rank = lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    best = told.withColumn("best", F.array_max(F.transform("runs", rank)))
    return best.select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
