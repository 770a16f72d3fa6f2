"""Periodic runs, resampling towards a target and token files, against brute force and exact round trips."""

import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticktally.llm import periodic_runs, target_resampling, token_files
from ticktally.llm.shingles import mix

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the tests: repeats, ties, special tokens, nulls, repeated rows and clashing columns."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(80)]
    texts = []
    for _ in range(80):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 120))]
        unit = words[-rng.randint(1, 9):]
        texts.append(" ".join(words + unit * rng.randint(0, 6)))
    texts += ["", None, " \t\n\v\f\r ", "one", "la " * 20_000, "A b  A b <|endoftext|>x It's 3rd \x01 a\x01b \x01\x01 Ab.?! ab,x \x1f.\u00a0É'S ab.'s ab", texts[0], texts[0]]
    rows = [(i - 5, t) for i, t in enumerate(texts)] + [(None, "no id " * 7), (None, None), (7, texts[1]), (7, texts[1])]
    extra = {n: F.lit("made") for n in ("runs", "collapsed", "score", "rank", "features", "ids", "file", "width", "lang")}
    return spark.createDataFrame(rows, DOCS).withColumns(extra).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def brute_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_in_any_split_equal_brute_force():
    rng = random.Random(1)
    for trial in range(400):
        words = []
        while len(words) < rng.randint(0, 70):
            repeated = words[-rng.randint(1, 12):] * 5 if words and rng.random() < 0.4 else []
            words += repeated[:rng.randint(1, 40)] or [rng.randrange(4)]
        codes, catcher, at = mix(np.array(words, np.uint64)), periodic_runs.SquareCatcher(), 0
        while at < len(codes):
            step = (1, len(codes), rng.randint(1, 9))[trial % 3]
            catcher.append(codes[at:at + step])
            at += step
        least = rng.choice([2, 6, 12])
        assert [tuple(r) for r in catcher.runs(least).tolist()] == brute_runs(words, least)


def test_periodic_runs_of_texts(docs, empty):
    found = periodic_runs.periodic_runs(docs)
    digests = {(r.doc_id, r.collapsed_sha256): r for r in periodic_runs.run_digests(found).collect()}
    expected = Counter((r.doc_id, r.text) for r in docs.collect() if len(r.text or "") < 10_000)
    rows = found.collect()
    assert len(rows) == docs.count() and periodic_runs.periodic_runs(empty).count() == 0
    seen = Counter()
    for (doc_id, text), n in expected.items():
        words = WORD.findall(text or "")
        runs = brute_runs(words, 12)
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert sum(r.doc_id == doc_id and r.collapsed == collapsed and [tuple(x) for x in r.runs] == runs for r in rows) >= n
        row = digests[doc_id, hashlib.sha256(collapsed.encode()).hexdigest()]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *(best or (None,) * 3))
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        seen[doc_id] += n
    long = next(r for r in rows if r.runs and r.runs[0].length == 20_000)
    assert long.collapsed == "la" and long.runs[0].period == 1 and sum(seen.values()) == len(rows) - 1


def test_crcs_of_many_features():
    features = [b"", b"a", b"ab", "é".encode(), b"x" * 3000, b"ba", b"a"]
    assert target_resampling.crc32_all(features).tolist() == [zlib.crc32(f) for f in features]
    assert target_resampling.crc32_all([]).tolist() == []


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, docs, longest):
    target = spark.createDataFrame([("abc é É ab", 1), (None, 2), ("da da d", 3)], "text string, doc_id int")
    word, m = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 500

    def buckets(text):
        words = word.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % m for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = [(r.doc_id, *buckets(r.text)) for r in docs.collect()]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in buckets(r.text)[1])
    scale = (sum(s.values()) + m) / (sum(t.values()) + m)
    gain = [math.floor(1000 * math.log((t[b] + 1) * scale / (s[b] + 1)) + 1e-9) for b in range(m)]
    expected = []
    for doc_id, n, found in rows:
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    drawn = Counter((r[0], *r[2:], place + 1) for place, r in enumerate(order[:30 * len(order) // 100]))
    got = target_resampling.resample(docs, target, 30, 20, m, longest, 7).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter((r[0], *r[2:]) for r in expected)
    assert Counter(tuple(r) for r in got if r["rank"] is not None) == drawn and drawn


def test_ranks_over_many_scores(spark):
    rng = random.Random(2)
    rows = [(i // 2, rng.randrange(-4000, 4000)) for i in range(3000)]
    got = target_resampling.ranked(spark.createDataFrame(rows, "doc_id long, score long")).collect()
    order = [(r.doc_id, r.score) for r in sorted(got, key=lambda r: r["rank"])]
    assert order == sorted(rows, key=lambda r: (-r[1], r[0])) and sorted(r["rank"] for r in got) == list(range(1, 3001))


def test_resampling_of_empty_tables(docs, empty):
    assert target_resampling.resample(empty, docs).count() == 0
    assert target_resampling.resample(docs, empty.select("text")).count() == docs.count()


def test_ascending_sequences():
    rng = np.random.default_rng(4)
    for size, most in [(0, 1), (1, 0), (1, 1 << 61), (700, 3), (3000, 10 ** 6), (900, 1 << 50)]:
        values = np.sort(rng.integers(0, most + 1, size))
        data = token_files.encode_ascending(values)
        read = token_files.Ascending(memoryview(data))
        assert len(read) == size and read.values().tolist() == values.tolist() == [read[i] for i in range(size)]
    # The form's bound for values 1000 apart is 2 + 10 bits each; every 256th value has 4 bytes more, and there is a header.
    assert len(token_files.encode_ascending(np.arange(100_000) * 1000)) <= 100_000 * 12 // 8 + 4 * (100_000 // 256 + 1) + 9


@pytest.mark.parametrize("file_ids", [500, 10 ** 6])
def test_token_files_round_trip(spark, docs, file_ids):
    from tokenizers import Tokenizer
    tokenizer, folder = Tokenizer.from_file(TOKENIZER), tempfile.mkdtemp()
    files = token_files.write_token_files(docs, folder, TOKENIZER, file_ids=file_ids)
    got = sorted(token_files.read_token_files(spark, folder, files).collect(), key=lambda r: r.start)
    ids = {r.text: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    assert Counter((r.doc_id, r.ids) for r in got) == Counter((r.doc_id, np.array(ids[r.text], "<u4").tobytes()) for r in docs.collect())
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert all(r.n_tokens == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) for r in got)
    # A single document is read by its place.
    name = files.orderBy("file").first().file
    one = token_files.TokenFile(open(os.path.join(folder, name), "rb").read())
    assert [one[i].astype("<u4").tobytes() for i in range(len(one))] == [bytes(r.ids) for r in got[:len(one)]]
    with pytest.raises(ValueError):
        token_files.TokenFile(bytes(100))


def test_parts_are_learned_once_in_any_case():
    from tokenizers import Tokenizer
    tokenizer, encoder = Tokenizer.from_file(TOKENIZER), token_files.Encoder(TOKENIZER)
    # Made-up texts; an added token counts only as it is written in the vocabulary.
    texts = ["Word, WORD, word, wOrd", "WORD'S ÉÉN! İ ẞ K Å", "End<|endoftext|> WORD", "<|ENDOFTEXT|> Word", None]
    for text in texts:
        (found,) = encoder.encode([text])
        assert np.frombuffer(found, f"<u{encoder.width}").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    once = token_files.Encoder(TOKENIZER)
    once.encode(texts[:1])
    assert set(once) == {b"word", b"word,", b","}


def test_token_files_of_far_ids_and_no_rows(spark, empty):
    folder = tempfile.mkdtemp()
    assert token_files.read_token_files(spark, folder, token_files.write_token_files(empty, folder, TOKENIZER)).count() == 0
    folder = tempfile.mkdtemp()
    far = spark.createDataFrame([(-2 ** 63, "a"), (0, "b"), (2 ** 63 - 1, "c")], DOCS)
    got = token_files.read_token_files(spark, folder, token_files.write_token_files(far, folder, TOKENIZER)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start) for r in got] == [(-2 ** 63, 0), (0, 2), (2 ** 63 - 1, 4)]
