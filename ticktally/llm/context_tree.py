"""Language-model scores of whole texts by context-tree weighting over bytes.

A text is its words in order, then an end.  Each byte is eight binary decisions, and each decision
is seen in the contexts of the last 0 to ``DEPTH`` bytes, across words, back to the start of the
text.  Every context keeps a Krichevsky-Trofimov estimate.  The weighting mixes the estimates of all depths by
how well each one codes the training text.  Scores freeze the trained tree, so a text's
probability doesn't depend on other scored texts.  A decision that was never seen in a context
takes the estimate of the deepest context that has seen it.

The corpus never meets a model in one place: texts are written as blocks of numbers with their own
lists of words and of byte windows, the lists are resolved by joins, and each block gets the values
of its own words and windows back.
"""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktally.llm.runs import map_groups
from ticktally.session import fresh_dir

DEPTH = 5
#: Text bytes in one block.
BLOCK_BYTES = 30 << 20
#: Words whose probabilities are worked out together; a text is never split.
SCORED_WORDS = 500_000
#: How many words of a text weigh as much as the tree does in the next word's probability.
PRIOR_WORDS = 1000.0
#: Kinds of training text with counts of their own; rarer kinds share one.
KINDS = 8
END = b"\n"
_HALF = np.log(0.5)


def _new_id() -> int:
    return int.from_bytes(os.urandom(8), "little", signed=True)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x >= 0.5: Stirling's series at x + 6, stepped back."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log probability that the estimator gives to so many zeros and ones in any order."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def byte_windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte of a text's words as ``context << 8 | byte`` (nearest context byte on top), and codes per word."""
    coded = [w if w == END else w + b" " for w in words]
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint64)
    codes = data.copy()
    for back in range(1, DEPTH + 1):
        # A text follows the end of another one.
        previous = np.concatenate((np.zeros(back - 1, np.uint64), np.array([END[0]], np.uint64), data))[:len(data)]
        codes |= previous << np.uint64(8 * (DEPTH + 1 - back))
    return codes, np.array([len(c) for c in coded], np.int64)


def text_windows(words: list[bytes], numbers: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The windows of whole texts, given as ``numbers`` of distinct ``words``, each text with its end.

    Only a word's first ``DEPTH`` bytes see what comes before it, so the windows belong to owners: the
    words own those further on, and each distinct pair of a context and a word's opening owns the
    others.  Returns the distinct windows in order, the owned windows in several parts, each with their
    owners, and for every number the owner of its opening; the word itself is its other owner.
    """
    codes, sizes = byte_windows(words)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    # Contexts without the bytes before the word.
    outside = (np.uint64(1) << (8 * np.maximum(DEPTH - place, 0)).astype(np.uint64)) - np.uint64(1)
    codes &= ~(outside << np.uint64(8))
    last = codes[starts + sizes - 1]
    after = np.append(((last & np.uint64(255)) << np.uint64(8 * (DEPTH - 1))) | (last >> np.uint64(16)), np.uint64(END[0] << 8 * (DEPTH - 1)))
    reach = np.append(np.where([w == END for w in words], DEPTH, np.minimum(sizes, DEPTH)), DEPTH).astype(np.uint64)

    history = np.concatenate((np.full(DEPTH, len(words), np.int64), numbers))
    context, filled = np.zeros(len(numbers), np.uint64), np.zeros(len(numbers), np.uint64)
    for back in range(1, DEPTH + 1):
        word = history[DEPTH - back:len(history) - back]
        context |= after[word] >> (np.uint64(8) * filled)
        filled = np.minimum(filled + reach[word], np.uint64(DEPTH))

    opening = np.minimum(sizes, DEPTH)
    del history, filled, word
    _, example, kind = np.unique(codes[starts + opening - 1] | (opening.astype(np.uint64) << np.uint64(8 * (DEPTH + 1))), return_index=True, return_inverse=True)
    contexts, at = np.unique(context, return_inverse=True)
    del context
    at *= len(example)
    at += kind[numbers]
    pairs, pair = np.unique(at, return_inverse=True)
    del at
    word, before = example[pairs % len(example)], contexts[pairs // len(example)]
    inner = place >= DEPTH
    owned = [(codes[inner], np.repeat(np.arange(len(words), dtype=np.int32), sizes)[inner])]
    for step in range(DEPTH):
        has = np.flatnonzero(opening[word] > step)
        owned.append((codes[starts[word[has]] + step] | ((before[has] >> np.uint64(8 * step)) << np.uint64(8)), (len(words) + has).astype(np.int32)))
    pair += len(words)
    return np.unique(np.concatenate([np.unique(c) for c, _ in owned])), owned, pair


def tree_estimates(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mix of depths 1 and over for the eight decisions of each window below one last byte.

    Returns the probabilities (-1: never seen at these depths) and, for the root, one row per
    decision node: node, log weighted probability, zeros, ones.
    """
    context, byte = codes >> np.uint64(8), (codes & np.uint64(255)).astype(np.int64)
    chance, roots = np.full((len(codes), 8), -1.0), []
    for k in range(8):
        node, bit = (1 << k) | (byte >> (8 - k)), (byte >> (7 - k)) & 1
        below = first = None
        for depth in range(DEPTH, 0, -1):
            keys = ((context >> np.uint64(8 * (DEPTH - depth))) << np.uint64(8)) | node.astype(np.uint64)
            _, rows, at = np.unique(keys, return_index=True, return_inverse=True)
            ones = np.bincount(at, counts * bit, len(rows))
            zeros = np.bincount(at, counts * (1 - bit), len(rows))
            own = _kt(zeros, ones)
            weighted = own if below is None else np.logaddexp(_HALF + own, _HALF + np.bincount(at[first], below, len(rows)))
            share = np.ones(len(rows)) if below is None else np.exp(_HALF + own - weighted)
            estimate = (np.where(bit, ones[at], zeros[at]) + 0.5) / (zeros + ones + 1)[at]
            mixed = np.where(chance[:, k] < 0, estimate, share[at] * estimate + (1 - share[at]) * chance[:, k])
            chance[:, k] = np.where((zeros + ones)[at] > 0, mixed, -1.0)
            below, first = weighted, rows
        roots.append(np.column_stack((node[first], below, zeros, ones)))
    return chance, np.concatenate(roots)


def with_root(chance: np.ndarray, bytes_: np.ndarray, root: np.ndarray) -> np.ndarray:
    """log10 probability of each window's byte, with depth 0 mixed in.  root: by node, log weight, zeros, ones."""
    total = np.zeros(len(bytes_))
    for k in range(8):
        node, bit = (1 << k) | (bytes_ >> (8 - k)), (bytes_ >> (7 - k)) & 1
        below, zeros, ones = root[node].T
        own = _kt(zeros, ones)
        share = np.exp(_HALF + own - np.logaddexp(_HALF + own, _HALF + below))
        estimate = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        total += np.log10(np.where(chance[:, k] < 0, estimate, share * estimate + (1 - share) * chance[:, k]))
    return total


def repeats(numbers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word of every text: how often the text had it before, and how many words came before.

    The k-th word's probability is then ``(seen + prior_words * chance) / (k + prior_words)``.
    """
    keys = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths) << np.uint64(32) | numbers
    order = np.argsort(keys, kind="stable")
    first = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
    rank = np.arange(len(keys))
    seen = np.empty(len(keys))
    seen[order] = rank - np.maximum.accumulate(np.where(first, rank, 0))
    return seen, rank - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _blocks(docs: DataFrame, kinds: int) -> DataFrame:
    """Texts as numbers of their block's own word list, with each word's count in the training texts of each kind.

    The block's distinct windows are listed too, with their counts in the training texts.
    """
    schema = ("block long, doc_ids array<long>, learn array<boolean>, lengths array<int>, numbers binary, "
              "words array<binary>, windows array<long>, window_counts array<long>, " + ", ".join(f"n{k} array<long>" for k in range(kinds)))
    names = ["block", "doc_ids", "learn", "lengths", "numbers", "words", "windows", "window_counts", *(f"n{k}" for k in range(kinds))]

    def encode(batches):
        def block():
            words = list(index)
            numbers = np.concatenate(parts)
            of = np.repeat(np.where(learn, kind, -1), lengths)
            counts = [np.bincount(numbers[of == k], minlength=len(words)) for k in range(kinds)]
            windows, owned, opening = text_windows(words, numbers)
            uses = np.bincount(numbers[of >= 0], minlength=opening.max() + 1) + np.bincount(opening[of >= 0], minlength=opening.max() + 1)
            seen = sum(np.bincount(np.searchsorted(windows, c), uses[owner], len(windows)) for c, owner in owned).astype(np.int64)
            return pa.RecordBatch.from_arrays([
                pa.array([_new_id()]), pa.array([ids], pa.list_(pa.int64())), pa.array([learn], pa.list_(pa.bool_())),
                pa.array([lengths], pa.list_(pa.int32())), pa.array([numbers.tobytes()]), pa.array([words], pa.list_(pa.binary())),
                pa.array([windows.view(np.int64)], pa.list_(pa.int64())), pa.array([seen], pa.list_(pa.int64())),
                *(pa.array([c], pa.list_(pa.int64())) for c in counts)], names=names)

        index, parts, ids, learn, kind, lengths, size = defaultdict(count().__next__), [], [], [], [], [], 0
        for batch in batches:
            for doc_id, text, keep, group in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "learn", "kind"))):
                words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                words.append(END)
                parts.append(np.fromiter(map(index.__getitem__, words), np.uint32, len(words)))
                ids.append(doc_id)
                learn.append(keep)
                kind.append(group)
                lengths.append(len(words))
                size += len(text or "")
                if size >= BLOCK_BYTES:
                    yield block()
                    index, parts, ids, learn, kind, lengths, size = defaultdict(count().__next__), [], [], [], [], [], 0
        if ids:
            yield block()

    return docs.mapInArrow(encode, schema)


def _window_scores(windows: DataFrame) -> DataFrame:
    """``code``, ``score``: log10 probability of every window's byte in its context."""
    spark = windows.sparkSession

    def grow(table: pa.Table):
        codes, n, last = (table[c].to_numpy() for c in ("code", "n", "last"))
        edges = np.concatenate(([0], np.flatnonzero(np.diff(last)) + 1, [len(last)]))
        for i, j in zip(edges[:-1], edges[1:]):
            chance, roots = tree_estimates(codes[i:j].astype(np.uint64), n[i:j].astype(float))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((codes[i:j], np.full(len(roots), -1)))),
                pa.array([c.tobytes() for c in chance] + [r.tobytes() for r in roots], pa.binary())], names=["code", "value"])

    saved = fresh_dir(spark, "context-tree")
    map_groups(windows.withColumn("last", F.shiftright("code", 8 * DEPTH)), "last", grow, "code long, value binary").write.parquet(saved)
    grown = spark.read.parquet(saved)

    # One row for each of the 255 decision nodes and each last byte: at most 65,280 rows.
    root = np.zeros((256, 3))
    for node, weight, zeros, ones in (np.frombuffer(r.value) for r in grown.where("code = -1").toLocalIterator()):
        root[int(node)] += weight, zeros, ones

    def finish(batches):
        for batch in batches:
            codes = batch.column("code").to_numpy()
            chance = np.frombuffer(b"".join(batch.column("value").to_pylist())).reshape(-1, 8)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(with_root(chance, codes & 255, root))], names=["code", "score"])

    return grown.where("code != -1").mapInArrow(finish, "code long, score double")


def _kinds(docs: DataFrame, learn: Column, kind: Column | None) -> tuple[Column, int]:
    """Each row's number among the most frequent kinds of training text (0: any other), and how many there are."""
    if kind is None:
        return F.lit(0), 1
    top = docs.where(learn & kind.isNotNull()).groupBy(kind.cast("string").alias("kind")).count().orderBy(F.desc("count"), "kind").limit(KINDS - 1)
    names = [r.kind for r in top.collect()]
    if not names:
        return F.lit(0), 1
    return F.coalesce(F.array_position(F.array(*map(F.lit, names)), kind.cast("string")), F.lit(0)).cast("int"), len(names) + 1


def score_texts(docs: DataFrame, learn: Column, kind: Column | None = None, prior_words: float = PRIOR_WORDS) -> DataFrame:
    """Model and unigram scores of ``docs(doc_id, text, ...)``, trained on the rows where ``learn`` is true.

    A word's probability starts from the context tree, which sees the bytes before the word too.  The corpus's counts of whole words, with
    the Krichevsky-Trofimov half taken off each for words not seen yet, extend the tree to its
    deepest context; the counts of each ``kind`` of training text (such as its language) refine
    them.  A text's probability mixes over the kinds by how well each explains the text, so the
    kind of a scored text is never read.

    Returns one row per input row: ``doc_id``, ``held_out`` (not learned from), ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (an add-0.1 unigram model over whole tokens),
    ``score`` (this model), both log10 probabilities, and ``bits_per_byte``, the model's code
    length.  A null or empty text is only its end.  Where ``learn`` is null the row is held out.
    Without any training text every decision is even.
    """
    spark = docs.sparkSession
    number, kinds = _kinds(docs, learn, kind)
    written = fresh_dir(spark, "text-blocks")
    _blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"), number.alias("kind")),
            kinds).write.option("compression", "zstd").parquet(written)
    counts = [f"n{k}" for k in range(kinds)]
    blocks = spark.read.parquet(written)
    pieces = (blocks.select("block", F.posexplode(F.arrays_zip("words", *counts)).alias("place", "w"))
              .select("block", "place", F.col("w.words").alias("word"), *(F.col(f"w.{n}").alias(n) for n in counts)))
    saved = fresh_dir(spark, "vocabulary")
    (pieces.groupBy("word").agg(*(F.sum(n).alias(n) for n in counts))
     .withColumn("c", sum((F.col(n) for n in counts), F.lit(0)).cast("long")).write.parquet(saved))
    vocabulary = spark.read.parquet(saved)
    sums = vocabulary.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ["c", *counts]), *(F.count_if(F.col(n) > 0).alias(f"d_{n}") for n in ["c", *counts])).first()
    total, distinct = sums["c"], sums["d_c"]
    windows = (blocks.select("block", F.posexplode(F.arrays_zip("windows", "window_counts")).alias("place", "w"))
               .select("block", "place", F.col("w.windows").alias("code"), F.col("w.window_counts").alias("n")))
    scores = _window_scores(windows.groupBy("code").agg(F.sum("n").alias("n")))
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]

    def refined(name: str, counted: np.ndarray, chance: np.ndarray) -> np.ndarray:
        return (np.maximum(counted - 0.5, 0) + 0.5 * sums[f"d_{name}"] * chance) / sums[name] if sums[name] else chance

    def score(block: pa.Table, values: pa.Table) -> pa.Table:
        place, of_word = values["place"].to_numpy(), values["score"].is_null().to_numpy()
        counted = np.empty((of_word.sum(), kinds), np.int64)
        counted[place[of_word]] = values["counts"].combine_chunks().flatten().to_numpy().reshape(-1, kinds)
        window_score = np.empty(len(place) - len(counted))
        window_score[place[~of_word]] = values["score"].to_numpy()[~of_word]
        words = block["words"][0].as_py()
        numbers = np.frombuffer(block["numbers"][0].as_py(), np.uint32)
        lengths = block["lengths"][0].values.to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        add = lambda x: np.add.reduceat(x[numbers], starts)
        c = counted.sum(axis=1)
        base = np.log10((c + 0.1) / (total + 0.1 * (distinct + 1)))
        size = np.array([len(w) + (w != END) for w in words])
        windows, owned, opening = text_windows(words, numbers)
        tree = sum(np.bincount(owner, window_score[np.searchsorted(windows, c)], opening.max() + 1) for c, owner in owned)
        del windows, owned, window_score
        used = [k for k in range(kinds) if sums[f"n{k}"]] or [0]
        weights = np.log10([[(sums[f"n{k}"] or 1) / (total or 1)] for k in used])

        def whole_texts(first: int, last: int) -> np.ndarray:
            rows = slice(starts[first], starts[last - 1] + lengths[last - 1])
            own = numbers[rows]
            chance = refined("c", c[own], 10 ** (tree[own] + tree[opening[rows]]))
            seen, before = repeats(own, lengths[first:last])
            by_kind = weights + np.array([np.add.reduceat(np.log10((seen + prior_words * refined(f"n{k}", counted[own, k], chance)) / (before + prior_words)),
                                                          starts[first:last] - starts[first]) for k in used])
            best = by_kind.max(axis=0)
            return best + np.log10((10 ** (by_kind - best)).sum(axis=0))

        # A few texts at a time, so that memory holds few values for each word.
        edges = np.append(np.flatnonzero(np.diff(starts // SCORED_WORDS, prepend=-1)), len(starts))
        model = np.concatenate([whole_texts(a, b) for a, b in zip(edges[:-1], edges[1:])])
        return pa.table([
            block["doc_ids"][0].values, pa.array(~block["learn"][0].values.to_numpy(zero_copy_only=False)), pa.array(lengths),
            pa.array(add((c > 0).astype(np.int64))), pa.array(np.full(len(lengths), total, np.int64)), pa.array(add(base)), pa.array(model),
            pa.array(-model / np.log10(2) / add(size))], names=names)

    of_words = pieces.select("block", "place", "word").join(vocabulary.select("word", F.array(*counts).alias("counts")), "word")
    found = (of_words.select("block", "place", "counts", F.lit(None).cast("double").alias("score"))
             .union(windows.select("block", "place", "code").join(scores, "code").select("block", "place", F.lit(None).cast("array<long>"), "score")))
    return (spark.read.parquet(written).select("block", "doc_ids", "learn", "lengths", "numbers", "words").groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double, bits_per_byte double"))
