"""Operators on texts, against brute force, exact round trips and held-out accuracy, on small rows made here."""

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticktally.llm import context_tree, graded_quality, jaccard_join, language_crf, mixing, packing, samples, surrogates
from ticktally.llm.shingles import text_slices

DOCS = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, a very long text and odd rows, all made up for the tests."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(600)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, hot, rows = draw(60), draw(120), []
    for i in range(150):
        text = draw(rng.randint(3, 200)) + (passage if i % 3 == 0 else [])
        rows.append(" ".join(text))
    for i in range(40):
        near = list(hot)
        for _ in range(i % 8):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        rows.append(" ".join(near))
    rows += [rows[0]] * 5 + [rows[1].upper(), " ".join(draw(20_000)), "", None, "  \t\n ", "one two", "One  two", "één twee", "<|endoftext|> end"]
    table = [(i, t, ["aa", "bb", None][i % 3], ["s1", "s2", "S3", None][min(i % 7, 3)]) for i, t in enumerate(rows)]
    table.append(table[3])
    return spark.createDataFrame(table, DOCS).withColumn("n", F.lit(1))


def brute_classes(rows):
    sets = {}
    for r in rows:
        w = words_of(r.text)
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("settings", [{}, {"region_rows": 4, "common_docs": 5}])
def test_near_duplicates_equal_brute_force(docs, settings):
    expected = brute_classes(docs.collect())
    got = jaccard_join.near_duplicates(docs, **settings).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_text_scores(docs):
    found = context_tree.score_texts(docs, F.col("doc_id") % 5 != 0, F.col("lang")).collect()
    rows = docs.collect()
    assert len(found) == len(rows)
    counts, total = {}, 0
    for r in rows:
        if r.doc_id % 5:
            for w in [*words_of(r.text), "\n"]:
                counts[w] = counts.get(w, 0) + 1
                total += 1
    texts = {r.doc_id: [*words_of(r.text), "\n"] for r in rows}
    for r in found:
        own = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 5 == 0, len(own), total)
        assert r.n_known == sum(w in counts for w in own)
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert abs(r.base_score - base) < 1e-6 * len(own) and r.score < 0 and r.bits_per_byte > 0


def test_context_tree_is_a_distribution():
    codes, lengths = context_tree.byte_windows([b"ab", b"abc", b"b", context_tree.END])
    assert lengths.tolist() == [3, 4, 2, 1]
    # All 256 bytes after one context, most of them never seen.
    seen, counts = np.unique(codes, return_counts=True)
    context = codes[1] >> np.uint64(8)
    every = (context << np.uint64(8)) | np.arange(256, dtype=np.uint64)
    last = context >> np.uint64(8 * (context_tree.DEPTH - 1))
    below = seen[(seen >> np.uint64(8 * context_tree.DEPTH)) == last]
    known = dict(zip(seen.tolist(), counts.tolist()))
    merged = np.unique(np.concatenate((below, every)))
    chance, roots = context_tree.tree_estimates(merged, np.array([known.get(c, 0) for c in merged.tolist()], float))
    root = np.zeros((256, 3))
    for node, *values in roots:
        root[int(node)] += values
    score = context_tree.with_root(chance, (merged & np.uint64(255)).astype(int), root)
    assert abs((10 ** score[np.isin(merged, every)]).sum() - 1) < 1e-9


def test_contexts_cross_words():
    rng = random.Random(8)
    vocabulary = [context_tree.END, *{"".join(rng.choice("ab\0") for _ in range(rng.randint(1, 9))).encode() for _ in range(60)}]
    texts = [[rng.randrange(1, len(vocabulary)) for _ in range(rng.randint(0, 30))] + [0] for _ in range(40)]
    numbers = np.array([n for t in texts for n in t], np.uint32)
    windows, parts, opening = context_tree.text_windows(vocabulary, numbers)
    # A different weight for each window shows whether every word gets exactly its own.
    weight = np.array([hash((int(w), 1)) % 10 ** 6 for w in windows], float)
    owned = sum(np.bincount(owner, weight[np.searchsorted(windows, codes)], opening.max() + 1) for codes, owner in parts)
    expected = []
    for text in texts:
        codes, sizes = context_tree.byte_windows([vocabulary[n] for n in text])
        assert np.isin(codes, windows).all()
        expected += np.add.reduceat(weight[np.searchsorted(windows, codes)], np.cumsum(sizes) - sizes).tolist()
    assert (owned[numbers] + owned[opening]).tolist() == expected
    # The same word after different words has different contexts.
    codes, _ = context_tree.byte_windows([b"xy", b"a", b"xz", b"a"])
    assert codes[3] != codes[8]


def test_word_order_counts(spark):
    # Made-up texts in which "b" always follows "a".
    rows = [(i, "a b c d " * 20, "x") for i in range(1, 20)] + [(100, "a b c d", "x"), (200, "b a d c", "x")]
    found = {r.doc_id: r for r in context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 100).collect()}
    assert abs(found[100].base_score - found[200].base_score) < 1e-9 and found[100].score > found[200].score


def test_mix_takes_near_targets(docs):
    found = mixing.mix_sources(docs).toPandas()
    assert len(found) == docs.count()
    sizes = {r.doc_id: len(words_of(r.text)) for r in docs.collect()}
    assert all(r.size == sizes[r.doc_id] and 0 <= r.taken <= 2 * r.size for r in found.itertuples())
    by_source = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert abs(by_source.target.sum() - 1.5 * found["size"].sum()) < 1e-6 * found["size"].sum()
    assert ((by_source.taken - by_source.target).abs() <= found["size"].max() / 2 + 1).all()
    again = mixing.mix_sources(docs).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_packed_sequences_hold_their_token_ids(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["a \u00a0 \u00a0 b", "one two  three", "x \n y\n\n z \t", None, "", "word " * 3000]
    # The first document is in the table twice, as a mix of sources leaves it.
    rows = [(0, texts[0]), *enumerate(texts)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), os.path.join(folder, "byte_bpe_50k.tiktoken"), with_ids=True).collect()
    tokenizer, found = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), {}
    for r in sorted(packed, key=lambda r: r.start):
        assert len(r.ids) == r.length
        found.setdefault((r.doc_id, r.copy), []).extend(r.ids)
    expected = {(i, 1): tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert found == expected | {(0, 2): expected[0, 1]}
    whole = {r.sequence_id: r.ids for r in packing.sequences(spark.createDataFrame(packed)).collect()}
    assert all(whole[r.sequence_id][r.offset:r.offset + r.length] == r.ids for r in packed)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], np.uint32) for r in docs.collect()}
    found = packing.pack_documents(docs.dropDuplicates(["doc_id"]), os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    for r in found.itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
    assert found.groupby("doc_id").length.sum().to_dict() == {k: len(v) for k, v in ids.items()}
    placed = found.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    fill = found.groupby("sequence_id").length.sum()
    assert fill.max() <= 2048 and len(fill) <= -(-found.length.sum() // 2048) + 1


def test_exchange_empties_bins():
    lengths = [6, 6, 5, 5, 4, 4]
    packed = packing.exchange([[0, 4], [1], [2, 3], [5]], lengths, 10)
    assert len(packed) == 3 and sorted(i for b in packed for i in b) == list(range(6))
    assert all(sum(lengths[i] for i in b) <= 10 for b in packed)


def test_languages_of_code_switched_words():
    rng = random.Random(3)
    spoken = {"aa": ["kato", "mika", "tokka", "sami"], "bb": ["strenz", "wurf", "schelt", "bronk"]}
    say = lambda lang, n: " ".join(rng.choice(spoken[lang]) + rng.choice(["", ",", "."]) for _ in range(n))
    labels = ["aa", "bb"] * 60
    field = language_crf.train([say(lang, 30) for lang in labels], labels)
    assert all(language_crf.text_shares(field, [say(lang, 5)])[0].argmax() == k for k, lang in enumerate(("aa", "bb")) for _ in range(20))
    words = language_crf.Words([say("aa", 6) + " " + say("bb", 8)])
    share, _ = field.shares(field.emissions(words), words.number, words.lengths)
    assert share.argmax(1).tolist() == [0] * 6 + [1] * 8


def test_language_of_odd_texts(spark, docs):
    field = language_crf.fit(docs, F.lit(True), 50)
    found = {r.doc_id: r for r in language_crf.identify(docs.withColumn("score", F.lit("clash")), field).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[i] or ""))
    assert {r.lang_pred for r in language_crf.identify(docs, None).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rng = random.Random(4)
    spoken = {"aa": ["kato", "mika", "tokka", "sami"], "bb": ["strenz", "wurf", "schelt", "bronk"], "cc": ["ouille", "yequeau", "huivre"]}
    labels = ["cc" if i % 1000 == 7 else ["aa", "bb"][i % 2] for i in range(4000)]
    rows = [(i, " ".join(rng.choice(spoken[lang]) for _ in range(12)), lang) for i, lang in enumerate(labels)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_crf.identify(table, language_crf.fit(table, F.lit(True), 60)).where("lang = 'cc'").collect()
    assert [r.lang_pred for r in found] == ["cc"] * 4


def test_sample_of_each_group_is_bounded_by_whole_texts(spark):
    rows = [(i, "x" * 100, "a") for i in range(50)] + [(99, "y" * 100, "b")] * 30 + [(100, "z" * 5000, "c"), (101, "z" * 9000, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    draw = lambda *bounds: sorted((r.lang, len(r.text)) for r in samples.hashed_sample_of_each(table, "lang", *bounds, "test", 1000))
    assert draw(10, 10 ** 6) == [("a", 100)] * 8 + [("b", 100), ("c", 5000)]
    assert draw(10, 5500) == [("a", 100)] * 4 + [("b", 100), ("c", 5000)]
    assert draw(2, 10) == [("a", 100), ("b", 100), ("c", 5000)]


def test_grades_on_held_out_texts(spark):
    rng = random.Random(9)
    plain = ["river", "table", "green", "walk", "seven", "paper"]
    # Made up: grade 0 has a marked word, grade 1 has stray symbols, grade 2 is plain.
    make = {0: lambda: ["grumph"], 1: lambda: ["table%%%"], 2: list}
    rows = [(i, " ".join(make[i % 3]() + [rng.choice(plain) for _ in range(20)]), i % 3) for i in range(600)]
    model = graded_quality.fit(spark.createDataFrame(rows[:400], "doc_id long, text string, grade int"))
    tails = model.tails([r[1] for r in rows[400:]])
    assert np.mean([(t >= 0.5).sum() == r[2] for t, r in zip(tails, rows[400:])]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len(graded_quality.grade_texts(odd, model).where("tail_probability between 0 and 1").collect()) == 2
    assert graded_quality.grade_texts(odd, None).where("selected is null").count() == 2


def test_surrogates_keep_format_and_stay_distinct(spark):
    secrets = surrogates.Surrogates("test")
    # All personal data here is made up for the test.
    text = "Mail jo.27@mail6.example.com or +1 (017) 555-7713, host 10.0.0.7, card 4539578763621486, Mrs. Anna Smith."
    made, found = secrets.rewrite(text)
    assert [f[0] for f in found] == ["email", "phone", "ip", "card", "name"]
    assert not any(original in made for _, original, _ in found)
    assert re.fullmatch(r"Mail \w\w\.\d\d@\w{4}\d\.\w{7}\.com or \+1 \(\d{3}\) \d{3}-\d{4}, host [\d.]+, card \d{16}, Mrs\. \w+ S?\w+\.", made)
    digits = [int(d) for d in reversed(found[3][2])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    for size in (2, 3, 10, 97, 1000):
        moved = [secrets._permute(i, size, "all") for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(a != b for a, b in enumerate(moved))
    clean = "Nothing to hide in version 4.0 of 2024."
    assert secrets.rewrite(clean) == (clean, []) and secrets.rewrite(None) == (None, [])
    table = spark.createDataFrame([(1, text), (2, text), (3, None), (4, clean)], "doc_id long, text string")
    again = {r.doc_id: r.text for r in surrogates.replace_entities(table, "test").collect()}
    assert again == {1: made, 2: made, 3: None, 4: clean}
    assert surrogates.surrogate_collisions(surrogates.entities(table, "test")).count() == 0


def test_surrogates_of_capital_secrets_and_hyphenated_phones():
    secrets = surrogates.Surrogates("test")
    # The secrets and phone numbers are made up for the test.
    for token in ("9233a8ec" * 4, "ab12cd34" * 4, "0f" * 20):
        low, high = (secrets.rewrite(f'token = "{t}"') for t in (token, token.upper()))
        assert [f[:2] for f in low[1] + high[1]] == [("secret", token), ("secret", token.upper())]
        assert token not in low[0] and high[0] == low[0].upper().replace("TOKEN", "token")
    for text in ("Call 212-555-0187.", "CALL 1-212-555-0187 NOW", "Tel.212-555-0187--day"):
        made, found = secrets.rewrite(text)
        assert [f[:2] for f in found] == [("phone", "212-555-0187")]
        assert made != text and re.fullmatch(text.replace("212-555-0187", r"\d{3}-\d{3}-\d{4}"), made)
    parts = "Part 12-212-555-0187-9 and 212-555-01877."
    assert secrets.rewrite(parts) == (parts, [])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert jaccard_join.near_duplicates(empty).count() == 0
    assert context_tree.score_texts(empty, F.lit(True)).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert packing.pack_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0
    assert language_crf.identify(empty, language_crf.fit(empty, F.lit(True))).count() == 0


def test_weighing_many_words_takes_little_memory():
    words = language_crf.Words([" ".join(f"w{i:x}ord{i}" for i in range(60_000))])
    field = language_crf.Field([str(k) for k in range(16)], np.random.default_rng(3).random((1 << language_crf.FEATURE_BITS, 16)), np.zeros((16, 16)))
    tracemalloc.start()
    found = field.emissions(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    features, count = words.features()
    assert peak < features.size * 16 * 8
    last = features[-count[-1]:]
    assert np.allclose(found[-1], field.weights[last].sum(axis=0) / np.sqrt(count[-1]))


def test_text_slices_are_bounded_and_keep_groups_whole():
    texts = pa.array(["x" * 40, None, "", "é" * 30, "y" * 500, "z"])
    slices = text_slices(texts, size=100)
    assert [i for a, b in slices for i in range(a, b)] == list(range(6)) and slices[0] == (0, 4)
    assert text_slices(pa.chunked_array([texts]), np.array([0, 3]), size=10) == [(0, 3), (3, 6)]
    assert text_slices(texts[:0]) == []


def test_windows_of_long_texts_take_little_memory():
    words = [context_tree.END, *(f"{i:x}".encode() for i in range(16))]
    numbers = np.random.default_rng(4).integers(0, len(words), 1_000_000).astype(np.uint32)
    tracemalloc.start()
    context_tree.text_windows(words, numbers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * len(numbers)
