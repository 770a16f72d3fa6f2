"""Packing tokenized documents into fixed-length training sequences.

Pieces are placed best-fit, longest first.  A local search then exchanges pieces between the
sequences that are not full: one or two pieces (or none) go out for one longer piece, whenever
that raises the sum of squared fills.  Fuller sequences get fuller and emptier ones run empty.
Pieces are dealt over shards of bounded size by hash, and each shard is packed by itself, so a
shard wastes at most part of its last sequences.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktally.llm.runs import map_groups
from ticktally.session import fresh_dir

SEQUENCE_TOKENS = 2048
#: Pieces packed together by one task.
SHARD_PIECES = 50_000
END_ID = 0
#: The byte-level BPE's split of a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
_CACHE_WORDS = 1_000_000
# White space that the split takes as one although single spaces stand in it.
_MIXED_SPACE = re.compile(r" \s+ ").search


class Encoder(dict):
    """Token ids of texts, as bytes of unsigned 32-bit integers, from a rank file of a byte-level BPE.

    The split never joins text across a single space, so each space-separated part is encoded once
    and remembered.  Texts with special tokens or several spaces in one run of white space are encoded whole.
    """

    def __init__(self, rank_file: str):
        import tiktoken
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        self[part] = ids = array("I", self._bpe.encode_ordinary(part)).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        if "  " in text or _MIXED_SPACE(text) or any(s in text for s in SPECIAL):
            return array("I", self._bpe.encode(text, allowed_special="all")).tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + part] for part in rest])


_encoders: dict[str, Encoder] = {}


def token_pieces(docs: DataFrame, rank_file: str, length: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (and the ``ids``): each document's tokens and an end, cut to fit.

    Only documents over ``length`` tokens are cut; their first piece is the shorter one.
    """
    def cut(batches):
        if rank_file not in _encoders:
            _encoders[rank_file] = Encoder(rank_file)
        encoder, end = _encoders[rank_file], array("I", [END_ID]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = (encoder.ids(text) if text else b"") + end
                total = len(ids) // 4
                starts = [0, *range(total % length or length, total, length)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), np.frombuffer(part, np.int32) if with_ids else None))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:6 if with_ids else 5]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[k]) for k in range(len(names))], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


class _Lengths:
    """Things by length, with the nearest length above or below found from a bit mask."""

    def __init__(self):
        self.at: dict[int, list[int]] = {}
        self.mask = 0

    def add(self, length: int, thing: int) -> None:
        self.at.setdefault(length, []).append(thing)
        self.mask |= 1 << length

    def pop(self, length: int) -> int:
        thing = self.at[length].pop()
        if not self.at[length]:
            self.mask ^= 1 << length
        return thing

    def remove(self, length: int, thing: int) -> None:
        self.at[length].remove(thing)
        if not self.at[length]:
            self.mask ^= 1 << length

    def least(self, at_least: int) -> int | None:
        above = self.mask >> at_least
        return at_least + (above & -above).bit_length() - 1 if above else None

    def most(self, at_most: int) -> int:
        return (self.mask & ((1 << (at_most + 1)) - 1)).bit_length() - 1


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item positions: longest first, each into the fullest bin that still takes it."""
    bins, free = [], _Lengths()
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = free.least(lengths[item])
        if room is None:
            at, room = len(bins), size
            bins.append([])
        else:
            at = free.pop(room)
        bins[at].append(item)
        if room > lengths[item]:
            free.add(room - lengths[item], at)
    return bins


def exchange(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Exchange items between bins that aren't full while the sum of squared fills rises; drops empty bins."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    home, items = {}, _Lengths()
    for at, held in enumerate(bins):
        if fill[at] < size:
            for item in held:
                home[item] = at
                items.add(lengths[item], item)
    waiting = sorted(set(home.values()), key=lambda at: fill[at])
    while waiting:
        at = waiting.pop()
        gap = size - fill[at]
        if not gap or not bins[at]:
            continue
        best = None
        for out in [(), *((i,) for i in bins[at]), *combinations(bins[at][:12], 2)]:
            gone = sum(lengths[i] for i in out)
            longest = items.most(min(size, gone + gap))
            while longest > gone and (best is None or longest - gone > best[0]):
                found = next((i for i in items.at[longest][-8:] if home[i] != at and fill[home[i]] < fill[at] + longest - gone), None)
                if found is not None:
                    best = (longest - gone, out, found)
                    break
                longest = items.most(longest - 1)
        if best is None:
            continue
        gain, out, item = best
        other = home[item]
        for i, source, to in [(item, other, at), *((i, at, other) for i in out)]:
            bins[source].remove(i)
            bins[to].append(i)
            home[i] = to
        fill[at] += gain
        fill[other] -= gain
        if fill[at] == size:
            for i in bins[at]:
                items.remove(lengths[i], i)
                del home[i]
        waiting += [other, at]
    return [b for b in bins if b]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece stands, gapless from 0.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``size``); other columns stay behind.  Equal
    rows are separate pieces.
    """
    shards = max(1, -(-pieces.count() // shard_pieces))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))

    def place(table: pa.Table):
        shard, lengths = table["shard"].to_numpy(), table["length"].to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]))
        sequence, offset = np.zeros(len(shard), np.int64), np.zeros(len(shard), np.int64)
        for i, j in zip(edges[:-1], edges[1:]):
            own = lengths[i:j].tolist()
            for number, held in enumerate(exchange(best_fit(own, size), own, size)):
                at = 0
                for item in held:
                    sequence[i + item], offset[i + item] = (int(shard[i]) << 32) + number, at
                    at += own[item]
        yield from (table.drop_columns("shard").append_column("sequence_id", pa.array(sequence))
                    .append_column("offset", pa.array(offset)).to_batches())

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return map_groups(dealt, "shard", place, schema)


def pack_documents(docs: DataFrame, rank_file: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Each piece of each document of ``docs(doc_id, text, ...)`` with its place in the packed sequences.

    A null or empty text is only its end token.  An empty table gives no pieces.  ``with_ids`` adds ``ids``,
    the piece's token ids, and ``copy``, which numbers the rows that share a ``doc_id`` from 1.
    """
    spark, saved = docs.sparkSession, fresh_dir(docs.sparkSession, "token-pieces")
    pieces = token_pieces(docs, rank_file, size, with_ids)
    if not with_ids:
        pieces.write.parquet(saved)
        return pack(spark.read.parquet(saved), size)
    # A document's pieces follow each other, so their first row stands for the document.
    row = F.monotonically_increasing_id()
    pieces.withColumn("row", row).write.parquet(saved)
    pieces = spark.read.parquet(saved)
    copy = F.dense_rank().over(Window.partitionBy("doc_id").orderBy(F.col("row") - F.col("piece")))
    placed = pack(pieces.drop("ids"), size).withColumn("copy", copy)
    return placed.join(pieces.select("row", "ids"), "row").drop("row")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``: the token ids of every sequence of ``pack_documents(..., with_ids=True)``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
