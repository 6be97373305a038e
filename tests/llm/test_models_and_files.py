"""Language ID, toxicity, language model, packing, token files and archives.

All texts are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import random
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import katz, language, packing, token_files, toxicity, warc
from pitwall.llm.tokens import encoder, tokenizer_file

ODD = ["", None, "   ", "12 34 !!", "it's 3.5, naïve. GRÖSSE!", "a\0b c", "ΣΑΣ ΑΣ.", "éx İI", "<|endoftext|> hi,", "日本語 … ,. a,, b.. 'S.", "x" * 3000]


def test_language_id(spark):
    chance = random.Random(1)
    parts = {"aa": ["tion", "the", "ing", "and"], "bb": ["keit", "und", "sch", "ß"]}
    make = lambda lang: " ".join("".join(chance.choice(parts[lang]) for _ in range(2)) for _ in range(40))
    rows = [(i, make(lang), lang, 0) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(1000 + i, t, None, 0) for i, t in enumerate(ODD)] + [(None, make("aa"), None, 0)]
    got = {r.doc_id: r for r in language.language_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 and not got[i].rejected for i, _, lang, _ in rows[:120])
    assert [got[1000 + i].lang_pred == "und" for i in range(4)] == [True] * 4 and got[None].lang_pred == "aa"
    assert len(got) == len(rows)


def test_character_probabilities_sum_to_one():
    grams, counted, _ = language.letter_grams([b"abac abba baca", b"cab"])
    model = language.KneserNey(["x"], [np.unique(grams[counted], return_counts=True)])
    context = np.uint64((ord("a") << 32) | (ord("b") << 16) | ord("a"))
    every = (context << np.uint64(16)) | np.arange(language.ALPHABET, dtype=np.uint64)
    assert np.exp(model.log_prob(every).astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_toxicity_learns_words(spark):
    chance = random.Random(2)
    rows = [(i, " ".join(chance.choice("stone river walks north lake".split()) for _ in range(30)) + (" Nastyword!" if i % 4 == 0 else ""), 1) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _, _ in rows] + [(900, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_report(docs, labels).collect()}
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert held == sorted(i for i in range(400) if got[i].held_out)
    assert all(got[i].predicted == int(i % 4 == 0) for i in held) and 0 <= got[900].score <= 1 and len(got) == 402


def test_toxicity_learns_words_that_matter_only_together(spark):
    """A mention is as often toxic as any text, and an insult mostly harmless; both together always are toxic."""
    chance, rows, labels = random.Random(3), [], []
    for i in range(9000):
        words = chance.choices("stone river walks north lake tree hill cloud".split(), k=20) + [f"w{chance.randrange(300)}" for _ in range(20)]
        mention = chance.random() < 0.12
        insult, slur = chance.random() < (0.12 if mention else 0.05), not mention and chance.random() < 0.12
        words += ["somegroup"] * mention + ["insultword"] * insult + ["slurword"] * slur
        chance.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(slur or (mention and insult))))
    neutral = " stone river walks north lake"
    rows += [(10_000, "insultword somegroup" + neutral), (10_001, "insultword" + neutral), (10_002, "somegroup" + neutral), (10_003, neutral)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_report(docs, labels.union(labels.limit(5))).collect()}
    assert [got[10_000 + i] for i in range(4)] == [1, 0, 0, 0]


def test_language_model(spark):
    chance = random.Random(4)
    rows = [(i, " ".join(chance.choice("a B c dd e f".split()) + chance.choice(["", "", str(chance.randrange(30))]) for _ in range(chance.randrange(30)))) for i in range(80)]
    rows += [(100 + i, t) for i, t in enumerate(ODD)]
    tokens = {i: [w.decode() for w in (t or "").encode().lower().split()] + [None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    words, pairs = Counter(), Counter()
    for i, own in tokens.items():
        if not held[i]:
            words.update(own)
            pairs.update(zip([None, *own], own))
    of = lambda counts: [sum(c == r for c in counts.values()) for r in range(1, katz.CUTOFF + 2)]
    single = katz.SingleWords([sum(words.values()), len(words), *of(words)])
    share = lambda w: float(single.probabilities(np.array([words[w]]))[0])
    assert sum(map(share, words)) + single.unseen == pytest.approx(1)
    kept = katz.good_turing(of(pairs))
    left, taken = defaultdict(float), defaultdict(float)
    for (v, w), c in pairs.items():
        left[v] += (1 - kept[min(c, katz.CUTOFF + 1)]) * c
        taken[v] += share(w)

    def chance_of(v, w):
        c = pairs[v, w]
        if c:
            return kept[min(c, katz.CUTOFF + 1)] * c / (words[v] + katz.SPARE)
        return share(w) * ((left[v] + katz.SPARE) / (words[v] + katz.SPARE) / (1 - taken[v]) if words[v] else 1)

    assert sum(chance_of("a", w) for w in [*words, "never seen"]) == pytest.approx(1)
    got = {r.doc_id: r for r in katz.language_model_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    total = sum(words.values()) + len(words) + 1
    for i, own in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(words[w] > 0 for w in own), sum(words.values()))
        assert r.score == pytest.approx(sum(math.log10(chance_of(v, w)) for v, w in zip([None, *own], own)))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / total) for w in own))


def test_words_encode_like_texts():
    whole = Tokenizer.from_file(tokenizer_file())
    texts = [t or "" for t in ODD]
    want = [np.array(e.ids, "<u2").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert encoder(tokenizer_file()).encode([t.encode() for t in texts]) == want


def test_looked_up_words_give_the_ids_of_whole_texts(monkeypatch):
    # Made-up strings around the rules for word ends, case, special tokens and combining marks.
    parts = ["a", "B", "é", "É", ".", ",", "'", '"', "-", "3", "s", "×", "ÿ", "\u0301", "#", "<|", "<|endoftext|>", " ", "\n", "\u00a0", "漢", "ŉ", "\0", "½"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(3000)]
    coder = encoder(tokenizer_file())
    want = [np.array(e.ids, coder.dtype).tobytes() for e in coder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert coder.encode([t.encode() for t in texts]) == want
    monkeypatch.setattr("pitwall.llm.tokens.KNOWN_WORDS", 10)
    assert [coder.encode([t.encode()])[0] for t in texts[:300]] == want[:300]


def test_token_files(spark):
    rows = [(i, t, 5) for i, t in enumerate(ODD)] + [(None, "no id", 5), (3, "same id", 5), (70, "last words", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    got = token_files.token_file_report(spark, docs, tokenizer_file()).orderBy("start").collect()
    whole, at = Tokenizer.from_file(tokenizer_file()), 0
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    by_id = {r[0]: r[1] or "" for r in rows if r[0] != 3}
    for r in got:
        assert r.start == at
        at += r.n_tokens
        if r.doc_id != 3:
            ids = np.array([*whole.encode(by_id[r.doc_id], add_special_tokens=False).ids, 1], "<u4")
            assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


def test_damaged_record_is_noticed():
    data = bytearray(token_files.frame(b"payload"))
    assert token_files.unframe(bytes(data), 0) == b"payload"
    data[14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.unframe(bytes(data), 0)


def test_archives(spark):
    rows = [(4, "http://a/ü", "<p>one</p>"), (2, "http://b", "<p>one</p>"), (9, None, None), (8, "http://c\r\nX: y", ""), (5, "u", "é" * 5000), (None, "u", "<p>one</p>"), (None, "u", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {(r.page_id, r.payload_bytes): r for r in warc.archive_report(spark, pages).collect()}
    first = {"<p>one</p>": 2, "": 8, "é" * 5000: 5, "alone": None}
    assert len(got) == len(rows)
    for page, _, html in rows:
        payload, origin = (html or "").encode(), first[html or ""]
        r = got[page, len(payload)]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if page == origin else ("revisit", origin))


def test_members_of_a_wide_package():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package, package.open("big", "w", force_zip64=True) as member:
        member.write(b"stored bytes")
    at, size = warc.members(data, len(data.getvalue()))["big"]
    assert data.getvalue()[at : at + size] == b"stored bytes"


def test_packing(spark):
    chance = random.Random(6)
    rows = [(i, " ".join(["ab"] * chance.choice([1, 5, 20, 60, 150])) + f" {i % 50}", f"s{i % 4}" if i % 7 else None, 0) for i in range(300)] + [(900 + i, t, None, 0) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    got = packing.pack_documents(docs, tokenizer_file(), capacity=64).collect()
    coder, texts = encoder(tokenizer_file()), {r[0]: r[1] for r in rows}
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.doc_start, r.n_tokens))
        bins[r.sequence_id].append(r)
    for doc, text in texts.items():
        at = 0
        for start, n in sorted(pieces[doc]):
            assert start == at
            at += n
        assert at == len(coder.encode([(text or "").encode()])[0]) // 2 + 1
    for held in bins.values():
        assert sum(r.n_tokens for r in held) <= 64
        sources = [r.source for r in held if r.source is not None]
        assert len(sources) == len(set(sources)) and len({texts[r.doc_id] for r in held}) == len(held)
    assert len(bins) < 1.6 * sum(r.n_tokens for r in got) / 64


def test_best_fit_takes_the_tightest_compatible_bin():
    pieces = [(7, 1, 0), (6, 2, 0), (5, 4, 0), (3, 1, 0), (3, 8, 0)]
    assert packing.best_fit(pieces, 10) == [0, 1, 2, 1, 0]


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (language.language_report(none), toxicity.toxicity_report(none, labels), katz.language_model_report(none), packing.pack_documents(none, tokenizer_file()),
                  token_files.token_file_report(spark, none, tokenizer_file()), warc.archive_report(spark, pages)):
        assert found.collect() == []


def test_letters_do_not_depend_on_other_texts():
    wide = "！！，".encode()
    grams, predicts, bounds = language.letter_grams([wide, "𝒜𐐀 😀 a".encode()])
    alone, _, ends = language.letter_grams([wide])
    assert grams[: bounds[1]].tolist() == alone[: ends[1]].tolist()


def test_nothing_is_rejected_without_languages_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    found = language.identify_languages(docs, docs).collect()
    assert [(r.lang_pred, r.rejected) for r in found] == [("und", False)] * 2
