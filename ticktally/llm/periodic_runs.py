"""Periodic runs of words: stretches that repeat a word sequence at least twice in a row.

Words are appended to a growing sequence.  For every power of two L, each completed, aligned block of
L words is a catcher: it watches for its own copy 2L - 1 to 4L - 2 words further on.  A square whose
half has that many words always holds such a block in its first half, so no square escapes.  An
appended word completes one suffix of L words for each L, and two catchers are compared with it.  A
catch is extended both ways while the words stay equal, an open end goes on with the next words, and
squares that reach the same bounds are one run.  The work per word grows with the logarithm of the
longest text only.

A block is known by a 64-bit hash, built from the hashes of its halves.
"""

from __future__ import annotations

from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.llm.shingles import mix, text_blocks

MIN_WORDS = 12
_LEFT = np.uint64(0x9E3779B97F4A7C15)


class SquareCatcher:
    """The runs of a sequence of unsigned 64-bit integers that grows by ``append``."""

    def __init__(self):
        #: ``blocks[k][i]`` stands for the 2**k words from word i on.
        self.blocks = [np.zeros(0, np.uint64)]
        self.start = self.end = self.period = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.blocks[0])

    def append(self, words: np.ndarray) -> None:
        """Take more words; any way to cut a sequence into calls finds the same runs."""
        old, size = len(self), len(self) + len(words)
        self.blocks[0] = np.concatenate((self.blocks[0], words))
        for k in range(1, size.bit_length()):
            if k == len(self.blocks):
                self.blocks.append(np.zeros(0, np.uint64))
            half, have, last = 1 << (k - 1), len(self.blocks[k]), size - (1 << k) + 1
            parts = self.blocks[k - 1]
            fresh = mix(parts[have:last] * _LEFT + parts[have + half:last + half])
            self.blocks[k] = np.concatenate((self.blocks[k], fresh))
        if old:
            going = self.end == old
            self.end[going] += self._ahead(self.end[going] - self.period[going], self.end[going])
            self._keep((self.end == size) | (self.end - self.start >= 2 * self.period))
        for k in range(len(self.blocks)):
            self._catch(k, max(0, old - (1 << k) + 1))

    def _keep(self, chosen: np.ndarray) -> None:
        self.start, self.end, self.period = self.start[chosen], self.end[chosen], self.period[chosen]

    def _catch(self, k: int, first: int) -> None:
        """Compare the suffixes of 2**k words that start at ``first`` or later with their catchers."""
        blocks, length = self.blocks[k], 1 << k
        caught, copies = [], []
        for reach in (2 * length - 1, 3 * length - 1):
            begin = max(first, reach)
            catchers = (np.arange(begin - reach, len(blocks) - reach) >> k) << k
            hits = np.flatnonzero(blocks[begin:] == blocks[catchers])
            caught.append(catchers[hits])
            copies.append(hits + begin)
        a, b = np.concatenate(caught), np.concatenate(copies)
        # Inside a run whose period is at most the block's length, a catch can only be that run again.
        known = np.flatnonzero((self.period <= length) & (self.end - self.start >= 2 * self.period))
        if len(a) and len(known):
            known = known[np.argsort(self.start[known])]
            furthest = np.maximum.accumulate(self.end[known])
            at = np.searchsorted(self.start[known], a, "right")
            new = (at == 0) | (furthest[at - 1] < b + length)
            a, b = a[new], b[new]
        if not len(a):
            return
        start = a - self._behind(a, b)
        end = b + length + self._ahead(a + length, b + length)
        real = (end - start >= 2 * (b - a)) | (end == len(self))
        found = np.stack((np.concatenate((self.start, start[real])), np.concatenate((self.end, end[real])), np.concatenate((self.period, (b - a)[real]))))
        self.start, self.end, self.period = np.unique(found, axis=1)

    def _ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on (a < b)."""
        a, b, begin = a.copy(), b.copy(), b
        for k in reversed(range(len(self.blocks))):
            blocks = self.blocks[k]
            on = np.flatnonzero(b < len(blocks))
            on = on[blocks[a[on]] == blocks[b[on]]]
            a[on] += 1 << k
            b[on] += 1 << k
        return b - begin

    def _behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b`` (a < b)."""
        a, b, begin = a.copy(), b.copy(), a
        for k in reversed(range(len(self.blocks))):
            blocks, length = self.blocks[k], 1 << k
            on = np.flatnonzero(a >= length)
            on = on[blocks[a[on] - length] == blocks[b[on] - length]]
            a[on] -= length
            b[on] -= length
        return begin - a

    def runs(self, min_words: int = MIN_WORDS) -> np.ndarray:
        """Rows ``start, length, period`` of every run with ``min_words`` or more, by start, then period."""
        length = self.end - self.start
        found = np.stack((self.start, length, self.period), axis=1)[length >= np.maximum(min_words, 2 * self.period)]
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        # A run has its smallest period; multiples of it reach the same bounds.
        again = np.zeros(len(found), bool)
        again[1:] = (found[1:, :2] == found[:-1, :2]).all(axis=1)
        found = found[~again]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


def _text_runs(texts: list[str | None], min_words: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The runs of all texts, how many each text has, and the texts without repeats."""
    numbers = count()
    known: dict[bytes, int] = {}
    words = [(text or "").encode().split() for text in texts]
    catcher, begins, codes = SquareCatcher(), [0], []
    for held in words:
        for word in held:
            if word not in known:
                known[word] = next(numbers)
        # A word of its own ends each text, so nothing repeats across texts.
        codes.append(np.fromiter(map(known.__getitem__, held), np.uint64, len(held)))
        codes.append(np.array([next(numbers)], np.uint64))
        begins.append(begins[-1] + len(held) + 1)
    catcher.append(mix(np.concatenate(codes) + _LEFT))
    runs = catcher.runs(min_words)
    home = np.searchsorted(begins, runs[:, 0], "right") - 1
    steps = np.zeros(begins[-1] + 1, np.int32)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(steps) == 0
    in_text = np.bincount(home, minlength=len(texts))
    collapsed = [b" ".join(compress(held, kept[begin:begin + len(held)].tolist()) if n else held).decode()
                 for held, begin, n in zip(words, begins, in_text.tolist())]
    runs[:, 0] -= np.array(begins)[home]
    return runs, in_text, collapsed


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs(doc_id, text, ...)``.

    ``runs`` lists ``start, length, period`` in words, by start, then period: each stretch of at least
    ``min_words`` words and two periods that no neighbouring word extends.  ``collapsed`` is the text
    with only the first period of each run, its words joined by one space.  A null text and one
    without words have no runs and an empty ``collapsed``; repeated rows each give a row.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches):
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for texts in text_blocks(batch.column("text").to_pylist(), 1 << 20):
                runs, in_text, collapsed = _text_runs(texts, min_words)
                edges = pa.array(np.concatenate(([0], np.cumsum(in_text))), pa.int32())
                flat = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in range(3)], fields=list(kind))
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(texts)), pa.ListArray.from_arrays(edges, flat), pa.array(collapsed, pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row of figures per row of ``periodic_runs``: the longest run (ties: smallest start, then period) and digests.

    ``runs_sha256`` covers ``start,length,period`` and a line feed for every run, ``collapsed_sha256``
    the collapsed text.  Without runs, the longest run's columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (found.withColumn("_best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"),
                    (-F.col("_best.period")).alias("period"), F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
