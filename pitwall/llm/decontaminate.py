"""Removal of benchmark passages from training documents.

The benchmark's words form one generalised suffix automaton. Documents stream through it; at every
word the automaton knows the longest run ending there that also occurs in an item. Runs of at least
``window`` words, and whole items that are shorter, are benchmark passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import small_batches, staged
from pitwall.llm.words import ALPHANUMERIC, hash_words

#: Most benchmark text in one automaton. A larger benchmark is matched in blocks, one pass each.
BLOCK_BYTES = 1 << 20
#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
FOLD = bytes((b + 32 if 65 <= b <= 90 else b) if ALPHANUMERIC[b] else 32 for b in range(256))


class SuffixAutomaton:
    """All runs of words of all items, and which items a run of ``window`` words belongs to."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        split = [(name, text.translate(FOLD).split()) for name, text in items]
        for _, words in split:
            last = 0
            for word in words:
                last = self._extend(last, word)
        by_length = sorted(range(len(self.link)), key=self.length.__getitem__)
        #: The state that holds the run of ``window`` words at the end of a state's runs.
        self.anchor = list(range(len(self.link)))
        for s in by_length[1:]:
            if self.length[self.link[s]] >= window:
                self.anchor[s] = self.anchor[self.link[s]]
        self.items: dict[int, set[str]] = {}
        short: dict[int, tuple[int, set[str]]] = {}
        for name, words in split:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    self.items.setdefault(self.anchor[state], set()).add(name)
            if 0 < len(words) < window:
                short.setdefault(state, (len(words), set()))[1].add(name)
        #: Short items that end a state's runs, longest first.
        self.short: list[tuple] = [()] * len(self.link)
        for s in by_length[1:]:
            self.short[s] = ((short[s],) if s in short else ()) + self.short[self.link[s]]

    def _state(self, length: int) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, parent: int, word: bytes, child: int) -> int:
        """Give the runs of ``child`` that follow ``parent``'s a state of their own."""
        copy = self._state(self.length[parent] + 1)
        self.next[copy], self.link[copy] = dict(self.next[child]), self.link[child]
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, parent = self._state(self.length[last] + 1), last
        while parent >= 0 and word not in self.next[parent]:
            self.next[parent][word] = new
            parent = self.link[parent]
        if parent >= 0:
            child = self.next[parent][word]
            self.link[new] = child if self.length[child] == self.length[parent] + 1 else self._split(parent, word, child)
        return new

    def match(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans [first, last] of benchmark passages, in order and apart, and the items they are from."""
        follow, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        state = run = 0
        spans: list[list[int]] = []
        names: set[str] = set()
        for at, word in enumerate(words):
            onward = follow[state].get(word)
            while onward is None and state:
                state = link[state]
                run = length[state]
                onward = follow[state].get(word)
            if onward is None:
                continue
            state, run = onward, run + 1
            size = 0
            if run >= window:
                size = run
                names |= self.items[self.anchor[state]]
            for words_in_item, found in short[state]:
                if words_in_item <= run:
                    size = max(size, words_in_item)
                    names |= found
            if size:
                first = at - size + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, at])
        return spans, names


def _match_block(items: list[tuple[str | None, bytes]], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(items, window)
        for batch in batches:
            row, text, _, before, earlier = batch.columns
            counts, spans, names = [], [], []
            for data, old_spans, old_names in zip(text.to_pylist(), before.to_pylist(), earlier.to_pylist()):
                words = (data or b"").translate(FOLD).split()
                found, items_found = automaton.match(words)
                counts.append(len(words))
                spans.append(_merge(old_spans + found) if old_spans else found)
                names.append(sorted(n for n in items_found.union(old_names) if n is not None))
            yield pa.record_batch([row, text, pa.array(counts, pa.int64()), pa.array(spans, before.type), pa.array(names, earlier.type)],
                                  names=["row", "text", "n_words", "spans", "items"])
    return run


def _merge(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(row, text, n_words, spans, items) for every row of ``docs``; ``row`` holds its columns.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and characters beyond ASCII. Spans
    are [first, last] word numbers; items are the ids, as sorted strings, whose passages occur. An
    item without words matches nothing; one without an id marks words but is not listed. A null
    text has no words.
    """
    small_batches(docs.sparkSession)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = docs.select(F.struct("*").alias("row"), F.col("text").cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<array<int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = [(r.name, bytes(r.text)) for r in own.collect()]
        found = found.mapInArrow(_match_block(rows, window), found.schema)
        if block < blocks - 1:
            found = staged(found, "benchmark-blocks")
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, text, spans = batch.columns
        kept = []
        for data, cuts in zip(text.to_pylist(), spans.to_pylist()):
            if cuts:
                _, starts, ends = hash_words(data, ALPHANUMERIC)
                parts, at = [], 0
                for first, last in cuts:
                    parts.append(data[at : starts[first]])
                    at = ends[last]
                data = b"".join([*parts, data[at:]])
            kept.append(data)
        yield pa.record_batch([row, pa.array(kept, pa.binary())], names=["row", "text"])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_covered: float = 0.5) -> DataFrame:
    """(row, clean_text): documents without their benchmark passages.

    Passages are cut out of the text. A document whose passages cover more than ``most_covered`` of
    its words goes as a whole.
    """
    found = benchmark_passages(docs, benchmark, window)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0] + 1)
    stays = found.where(covered <= F.col("n_words") * most_covered).select("row", "text", "spans")
    schema = f"row {stays.schema['row'].dataType.simpleString()}, text binary"
    return stays.mapInArrow(_cut, schema).select("row", F.col("text").cast("string").alias("clean_text"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0] + 1)
    return (benchmark_passages(docs.select("doc_id", "text"), benchmark)
            .select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated")))
