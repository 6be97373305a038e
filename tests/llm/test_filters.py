"""Line dedup, near-duplicates, decontamination and quality against brute-force versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from pitwall.llm import decontaminate, line_dedup, near_dup, quality

DOCS = "doc_id long, text string, lang string, source string, n_lines int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Small documents with copies, near copies, shared lines, nulls, a repeated row and a long text."""
    chance = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "Ko", "li", "mé", "tu") for b in ("ran", "so", "fit", "del", "um", "x.")]
    text = lambda n: " ".join(chance.choice(words) for _ in range(n))
    made = []
    for i in range(40):
        made.append("\n".join([text(chance.randint(3, 40)) for _ in range(4)] + (["  Shared FOOTER line \t"] if i % 3 == 0 else [])))
    for i in range(12):
        own = made[i].split(" ")
        own[chance.randrange(len(own))] = "changed"
        made.append(" ".join(own))
    made += [made[3], made[3], "", None, "one two", "one two", "\n\n", text(9000), "!!! ??? " * 6]
    out = [(i, t, "en" if i % 2 else None, f"s{i % 3}", 7) for i, t in enumerate(made)]
    return [*out, out[5], (None, made[7], None, None, None)]


def _texts(rows):
    return {(r[0], r[1]): r[1] or "" for r in rows}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(spark, rows, keep_first):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    holders = defaultdict(set)
    places = defaultdict(list)
    for doc, text in _texts(rows).items():
        for pos, line in enumerate(text.split("\n")):
            if key(line):
                holders[key(line)].add(doc)
                places[key(line)].append((doc, pos))
    found = {(r.row.doc_id, r.row.text): r for r in line_dedup.drop_repeated_lines(docs, min_docs=4, keep_first=keep_first).collect()}
    assert len(found) == len(_texts(rows))
    dropped = sum(r.n_dropped for r in found.values())
    repeated = [k for k, d in holders.items() if len(d) >= 4]
    assert dropped == sum(len(places[k]) - keep_first for k in repeated) > 0
    if not keep_first:
        for (doc, text), r in found.items():
            kept = "\n".join(line for line in (text or "").split("\n") if key(line) not in repeated)
            assert (r.kept_text or "") == kept and r.n_lines == (text or "").count("\n") + 1


def _shingles(text, n=5):
    words = WORD.findall(text.translate(LOWER))
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def test_near_duplicates(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    sets = {doc: _shingles(text) for doc, text in _texts(rows).items()}
    group = {d: {d} for d in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for d in group[b]:
                    group[d] = group[a]
    want = Counter((d[0], len(sets[d]), min((x[0] for x in group[d] if x[0] is not None), default=None)) for d in [(r[0], r[1]) for r in rows])
    got = near_dup.near_duplicate_report(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert near_dup.one_of_each_group(docs).columns == docs.columns
    repeated = [(1, "a b c d e f g", None, None, 0)] * 3 + [(None, "h i j k l m", None, None, 0)] * 2 + [(2, "A b c d e f g", None, None, 0)]
    assert sorted(r.text for r in near_dup.one_of_each_group(spark.createDataFrame(repeated, DOCS)).collect()) == ["a b c d e f g", "h i j k l m"]


def test_links_that_no_centre_has(spark):
    # Made-up texts in one bucket; only the first two are similar, and the last is the centre.
    made = [[f"w{i}at{k}" for k in range(100)] for i in range(12)]
    made[1] = [*made[0][:-1], "changed"]
    nodes = [b"%02d" % i for i in range(12)]
    shared = spark.createDataFrame([(1, node, 12) for node in nodes], "bucket long, node binary, n long")
    members = spark.createDataFrame([(node, " ".join(t).encode()) for node, t in zip(nodes, made)], "node binary, text binary")
    labels = near_dup._links(shared, members, 5, 85)
    assert labels is not None and {(bytes(r.node), bytes(r.label)) for r in labels.collect()} == {(b"00", b"00"), (b"01", b"00")}


def test_corpus_keeps_one_of_copies_at_four_fifths(spark):
    # Made-up texts: 4 of 204 words changed leave 180 of 220 shingles in common, a similarity of 0.82.
    words = [f"w{i}" for i in range(204)]
    changed = ["new" + w if i in (30, 70, 110, 150) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(i, " ".join(t), None, None, 1) for i, t in enumerate([words, changed])], DOCS)
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]
    assert all((1 - (p / 100) ** w) ** (near_dup.BINS // w) <= 1e-4 for p in (80, 85, 90) for w in [near_dup.band_width(p)])


def test_benchmark_passages(spark, rows):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(LOWER))
    long_text = rows[3][1].replace("\n", " ").split(" ")
    items = [(1, " ".join(long_text[2:20])), (2, "One, TWO"), (3, None), (4, " ".join(long_text[8:30])), (5, "..."), (11, " ".join(long_text[4:7])), (5, "one two")]
    docs, bench = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for (doc, raw), text in _texts(rows).items():
        words, hit, names = split(text), set(), set()
        for item, passage in items:
            own = split(passage or "")
            size = min(10, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == own[i : i + size]:
                        hit.update(range(j, j + size))
                        names.add(str(item))
        want[doc, len(words)] = (len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest())
    got = {(r.doc_id, r.n_words): (r.n_hit, r.n_items, r.items_sha256) for r in decontaminate.contamination_report(docs, bench).collect()}
    assert got == want and any(n for n, _, _ in want.values())
    clean = decontaminate.remove_benchmark_passages(docs, bench).select("row.doc_id", "clean_text").withColumnRenamed("clean_text", "text")
    assert decontaminate.contamination_report(clean, bench.where("item_id in (1, 4)")).where("contaminated").count() == 0




def test_quality_counts(spark, rows):
    def counted(text):
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    got = quality.quality_report(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter((r[0], *counted(r[1] or "")) for r in rows)


def test_quality_outliers(spark):
    chance = random.Random(3)
    usual = [(i, " ".join(chance.choice(["stone", "river", "a", "walking", "north"]) + str(chance.randrange(999)) for _ in range(chance.randint(60, 300))), "en", "s", 0) for i in range(200)]
    odd = [(1000 + i, " ".join(f"w{k}{i}" + "$%&*" * 3 for k in range(80)), "en", "s", 0) for i in range(20)]
    got = {r.doc_id: r.kept for r in quality.quality_report(spark.createDataFrame(usual + odd, DOCS)).collect()}
    assert all(got[r[0]] for r in usual) and not any(got[r[0]] for r in odd)


def test_quality_outliers_of_small_groups(spark):
    chance = random.Random(3)
    text = lambda: " ".join(chance.choice(["stone", "river", "a", "walking", "north"]) + str(chance.randrange(999)) for _ in range(chance.randint(60, 300)))
    small = [("en", "rare"), ("xx", "s"), (None, None)]
    usual = [(i, text(), *(small[i % 3] if i < 12 else ("en", "s")), 0) for i in range(200)]
    odd = [(1000 + i, " ".join(f"w{k}{i}" + "$%&*" * 3 for k in range(80)), *small[i % 3], 0) for i in range(6)]
    got = {r.doc_id: r.kept for r in quality.quality_report(spark.createDataFrame(usual + odd, DOCS)).collect()}
    assert all(got[r[0]] for r in usual) and not any(got[r[0]] for r in odd)


def test_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    bench = spark.createDataFrame([], "item_id long, text string")
    for found in (line_dedup.repeated_line_report(none), near_dup.near_duplicate_report(none), decontaminate.contamination_report(none, bench), quality.quality_report(none)):
        assert found.collect() == []


def test_groups_that_share_buckets_are_all_found(spark):
    """Many variants of one text, of which few are within reach of any single one."""
    chance = random.Random(12)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(160):
        words = list(base)
        for at in chance.sample(range(0, 120, 6), 3):
            words[at] = f"x{chance.randrange(4)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS)
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    assert {r.doc_id: r.component_id for r in near_dup.near_duplicate_report(docs).collect()} == dict(enumerate(group))


def test_passages_of_items_without_an_id(spark):
    passage = " ".join(f"q{i}" for i in range(12))
    docs = spark.createDataFrame([(1, passage, None, None, 0)], DOCS)
    items = spark.createDataFrame([(None, passage), (7, passage)], "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, items).first()
    assert found["items"] == ["7"] and found["spans"] == [[0, 11]]
