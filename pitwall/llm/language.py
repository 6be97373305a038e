"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model over four characters. The models share sorted
arrays of n-gram hashes, so one search finds the probabilities under all languages. The language
with the lowest cross-entropy per character wins; a text that is unlikely even then is rejected, by
a limit calibrated on texts that the models were not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import small_batches, staged
from pitwall.llm.words import grouped, mix

ORDER = 4
DISCOUNT = 0.75
#: Documents per language that the models are fitted on; as many again calibrate the rejection.
SAMPLE_DOCS = 1000
START, GAP = 1, 32
ALPHABET = 1 << 16
GROUP = 1 << 18
#: Standard deviations above the usual cross-entropy at which a long text is rejected.
REJECT_AT = 8.0


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case letter of every character of the basic plane; GAP for what is no letter."""
    codes = np.full(ALPHABET, GAP, dtype=np.uint64)
    for i in range(ALPHABET):
        if chr(i).isalpha():
            low = chr(i).lower()
            codes[i] = ord(low) if len(low) == 1 else i
    codes[0] = START
    return codes


def letter_grams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed four-character grams, which of them predict a character, and where each text begins.

    Letters are lower-cased; whatever lies between letters is one gap.
    """
    marked = ["\0" * (ORDER - 1) + (t or b"").decode("utf-8", "replace").replace("\0", " ") + " " for t in texts]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _folded()[np.minimum(codes, ALPHABET - 1)]
    beyond = np.flatnonzero(codes >= ALPHABET)
    if len(beyond):
        # Letters beyond the basic plane share the range at its end.
        far = codes[beyond]
        letters = np.array([i for i in np.unique(far) if chr(i).isalpha()], np.uint32)
        chars[beyond] = np.where(np.isin(far, letters), ALPHABET - 1 - far % 4096, GAP)
    keep = np.ones(len(chars), dtype=bool)
    keep[1:] = (chars[1:] != GAP) | (chars[:-1] != GAP)
    first = np.concatenate([[0], np.cumsum([len(m) for m in marked])])
    bounds = np.concatenate([[0], np.cumsum(keep)])[first]
    chars = chars[keep]
    grams = chars.copy()
    for back in range(1, ORDER):
        grams[back:] |= chars[:-back] << np.uint64(16 * back)
    return grams, chars != START, bounds


class HashArray:
    """Sorted hashes of keys, entered through an index over their leading bits."""

    def __init__(self, keys: np.ndarray):
        hashes = mix(keys)
        #: Where each row of the sorted array was in ``keys``.
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        bits = len(keys).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.hashes >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of every key and whether the key is there; the row means nothing if it isn't."""
        hashes = mix(keys)
        slot = (hashes >> self.shift).astype(np.int64)
        at = np.minimum(self.first[slot], len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        left = np.flatnonzero(~known)
        left = left[self.first[slot[left] + 1] > at[left] + 1]
        while len(left):
            at[left] += 1
            hit = self.hashes[at[left]] == hashes[left]
            known[left[hit]] = True
            left = left[~hit]
            left = left[self.first[slot[left] + 1] > at[left] + 1]
        return at, known


def _tail(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & np.uint64((1 << 16 * n) - 1)


class KneserNey:
    """Probabilities of all languages by n-gram, and what their contexts leave to shorter ones."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """counts: for each language its distinct grams and how often each occurs."""
        self.languages = languages
        self.limit = (np.inf, 0.0)
        self.grams: dict[int, HashArray] = {}
        self.log_p: dict[int, np.ndarray] = {}
        self.contexts: dict[int, HashArray] = {}
        self.log_rest: dict[int, np.ndarray] = {}
        levels = {ORDER: counts}
        for n in range(ORDER - 1, 0, -1):  # a shorter gram counts once for each character before it
            levels[n] = [np.unique(_tail(grams, n), return_counts=True) for grams, _ in levels[n + 1]]
        for n in range(1, ORDER + 1):
            self._add(n, levels[n])

    def _add(self, n: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        all_grams = np.unique(np.concatenate([g for g, _ in counts]))
        all_contexts = np.unique(all_grams >> np.uint64(16))
        own = np.zeros((len(all_grams), len(counts)))
        rest = np.ones((len(all_contexts), len(counts)))
        context_of = np.searchsorted(all_contexts, all_grams >> np.uint64(16))
        for k, (grams, times) in enumerate(counts):
            at = np.searchsorted(all_grams, grams)
            context = context_of[at]
            total = np.bincount(context, times, len(all_contexts))
            kinds = np.bincount(context, minlength=len(all_contexts))
            seen = total > 0
            rest[seen, k] = DISCOUNT * kinds[seen] / total[seen]
            own[at, k] = (times - DISCOUNT) / total[context]
        shorter = np.exp(self.log_prob(_tail(all_grams, n - 1), n - 1)) if n > 1 else 1 / ALPHABET
        log_p = np.log(own + rest[context_of] * shorter)
        for keys, values, arrays, logs in ((all_grams, log_p, self.grams, self.log_p), (all_contexts, np.log(rest), self.contexts, self.log_rest)):
            arrays[n] = HashArray(keys)
            logs[n] = values[arrays[n].order].astype(np.float32)

    def log_prob(self, grams: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Log probability of each gram's last character under every language."""
        if not n:
            return np.full((len(grams), len(self.languages)), -np.log(ALPHABET), np.float32)
        at, known = self.grams[n].find(grams)
        out = self.log_p[n][at]
        if not known.all():
            missing = grams[~known]
            at, seen = self.contexts[n].find(missing >> np.uint64(16))
            out[~known] = np.where(seen[:, None], self.log_rest[n][at], 0) + self.log_prob(_tail(missing, n - 1), n - 1)
        return out

    def entropies(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy per character under every language, characters and letters of each text."""
        grams, counted, bounds = letter_grams(texts)
        logs = self.log_prob(grams)
        logs[~counted] = 0
        sizes = np.add.reduceat(counted, bounds[:-1], dtype=np.int64)
        letters = np.add.reduceat(counted & (_tail(grams, 1) != GAP), bounds[:-1], dtype=np.int64)
        return -np.add.reduceat(logs, bounds[:-1], axis=0, dtype=np.float64) / sizes[:, None], sizes, letters


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, texts = np.array(batch.column(0).to_pylist()), batch.column(1).to_pylist()
        for lang in np.unique(langs):
            own = [texts[i] for i in np.flatnonzero(langs == lang)]
            for i, j in grouped(own, GROUP):
                grams, counted, _ = letter_grams(own[i:j])
                distinct, times = np.unique(grams[counted], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(distinct)), pa.array(distinct.view(np.int64)), pa.array(times)], names=["lang", "gram", "n"])


def _predict(model: KneserNey):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores, heights, lengths, rejected = [], [], [], [], []
            for i, j in grouped(texts, GROUP):
                entropy, sizes, letters = model.entropies(texts[i:j])
                best = entropy.argmin(axis=1)
                lowest = entropy.min(axis=1)
                # Evidence of neighbouring characters overlaps, so it counts a quarter.
                odds = np.exp(-(entropy - lowest[:, None]) * np.minimum(sizes, 400)[:, None] / ORDER).sum(axis=1)
                usual, spread = model.limit
                names += [model.languages[k] if n else "und" for k, n in zip(best, letters)]
                scores.append(np.where(letters > 0, 1 / odds, 0.0))
                heights.append(lowest)
                lengths.append(sizes)
                rejected.append((letters == 0) | (lowest > usual + REJECT_AT * spread * np.sqrt(1 + 1000 / sizes)))
            if names:
                yield pa.record_batch([batch.column(0), pa.array(names), *(pa.array(np.concatenate(x)) for x in (scores, heights, lengths, rejected))],
                                      names=["row", "lang_pred", "score", "entropy", "n_chars", "rejected"])
    return run


def _scored(docs: DataFrame, model: KneserNey) -> DataFrame:
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_predict(model), f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, entropy double, n_chars long, rejected boolean")


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> KneserNey | None:
    """Fit on about ``sample_docs`` whole documents per language, chosen by a hash of their id and text.

    Rows without a text or a language are left out. None if no row is left.
    """
    usable = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("h"))
    sizes = usable.groupBy("lang").count()
    share = F.pmod("h", F.lit(1_000_000)) / 1_000_000
    # One row per language: sent to the texts, so that only those drawn are ever moved.
    drawn = staged(usable.join(F.broadcast(sizes), "lang").where(share < 2 * sample_docs / F.col("count")).select("lang", "text", "h"), "language-sample")
    fitting = F.pmod(F.shiftright("h", 40), F.lit(2)) == 0
    if drawn.where(fitting).groupBy("lang").count().count() < drawn.select("lang").distinct().count():
        fitting = F.lit(True)  # too few rows to set some aside
    pairs = drawn.where(fitting).select("lang", F.col("text").cast("binary").alias("text"))
    table = pairs.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not len(table):
        return None
    langs = np.array(table.column("lang").to_pylist())
    grams, times = table.column("gram").to_numpy().view(np.uint64), table.column("n").to_numpy()
    names = sorted(set(langs.tolist()))
    counts = []
    for name in names:
        own = np.flatnonzero(langs == name)
        own = own[np.argsort(grams[own])]
        counts.append((grams[own], times[own]))
    model = KneserNey(names, counts)
    held = drawn.where(~fitting).select("lang", "text")
    usual = _scored(held, model).where("lang_pred = row.lang").agg(F.avg("entropy"), F.stddev("entropy")).first()
    if usual[1]:
        model.limit = (usual[0], usual[1])
    return model


def identify_languages(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """(row, lang_pred, score, entropy, n_chars, rejected) for every row of ``docs``.

    ``lang_pred`` is a language of ``learn_from``, or ``und`` for a null text or one without
    letters. ``rejected`` marks those and texts unlike any of the languages. With nothing to learn
    from, every text is ``und`` and none is rejected.
    """
    model = fit_languages(learn_from)
    if model is None:
        return docs.select(F.struct("*").alias("row"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("entropy"),
                           F.lit(0).cast("long").alias("n_chars"), F.lit(False).alias("rejected"))
    return _scored(docs, model)


def fold(parts: int) -> Column:
    """The fold of a document, from a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), docs.where(~held_out))
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "entropy", "rejected")
