"""Token files: the ids of many documents in one array, with compact document boundaries.

A file holds a header, the documents' ids and their boundaries as two ascending sequences in
Elias-Fano form, and then all token ids one after another, each in as few whole bytes as the
vocabulary needs.  An ascending sequence keeps the low bits of its values in a packed array and the
high bits as gaps of a bit vector; the position of every 256th set bit is stored too, so any value is
found by reading a few bytes, and a document's tokens are one slice of the file.

A table of documents becomes a folder of such files in ascending order of the document id.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktally.llm.shingles import text_blocks
from ticktally.session import fresh_dir

MAGIC = b"TTOK"
#: Magic, bytes of an id, documents, documents without an id, least document id, bytes of the two sequences.
_HEADER = struct.Struct("<4sIQQqQQ")
_SEQUENCE = struct.Struct("<QB")
_SELECT_EVERY = 256
END_ID = 2
#: Token ids after which a file ends; a document is never split.
FILE_IDS = 4_000_000
#: Bytes of text that one task encodes and writes.
_TASK_BYTES = 32 << 20
_CACHE_PARTS = 600_000
_TOGETHER = 200
_MARK = b"\x01"
# A word of lower-case ASCII letters, which no normalizing joins or splits, and ASCII marks other than an apostrophe.
_WORD_AND_MARKS = re.compile(rb"([a-z]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def encode_ascending(values: np.ndarray) -> bytes:
    """An ascending sequence of integers from 0 on, in Elias-Fano form."""
    n = len(values)
    if not n:
        return _SEQUENCE.pack(0, 0)
    low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
    lows = np.empty((n, low_bits), np.uint8)
    for bit in range(low_bits):
        lows[:, bit] = (values >> bit) & 1
    ones = (values >> low_bits) + np.arange(n)
    highs = np.zeros(int(ones[-1]) + 1, np.uint8)
    highs[ones] = 1
    return b"".join([_SEQUENCE.pack(n, low_bits), ones[::_SELECT_EVERY].astype("<u4").tobytes(),
                     np.packbits(lows.ravel(), bitorder="little").tobytes(), np.packbits(highs, bitorder="little").tobytes()])


class Ascending:
    """An encoded ascending sequence that is read in place."""

    def __init__(self, data: memoryview):
        self.size, self.low_bits = _SEQUENCE.unpack_from(data)
        selected = _SEQUENCE.size + 4 * -(-self.size // _SELECT_EVERY)
        highs = selected + -(-self.size * self.low_bits // 8)
        self._select = np.frombuffer(data[_SEQUENCE.size:selected], "<u4")
        self._lows = np.frombuffer(data[selected:highs], np.uint8)
        self._highs = np.frombuffer(data[highs:], np.uint8)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        """The value at ``i``: the select entry before it, then a scan of the bits up to its own."""
        one = int(self._select[i // _SELECT_EVERY])
        left, byte = i % _SELECT_EVERY, one // 8
        if left:
            skipped = one % 8 + 1
            while True:
                bits = np.unpackbits(self._highs[byte:byte + 64], bitorder="little")
                found = np.flatnonzero(bits[skipped:])
                if len(found) >= left:
                    one = 8 * byte + skipped + int(found[left - 1])
                    break
                left, byte, skipped = left - len(found), byte + 64, 0
        at = i * self.low_bits
        window = int.from_bytes(self._lows[at // 8:(at + self.low_bits + 7) // 8].tobytes(), "little")
        return ((one - i) << self.low_bits) | ((window >> (at % 8)) & ((1 << self.low_bits) - 1))

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self._highs, bitorder="little"))[:self.size]
        lows = np.unpackbits(self._lows, bitorder="little")[:self.size * self.low_bits].reshape(self.size, self.low_bits)
        values = (ones - np.arange(self.size)) << self.low_bits
        for bit in range(self.low_bits):
            values |= lows[:, bit].astype(np.int64) << bit
        return values


def encode_file(doc_ids: list[int | None], tokens: list[bytes], width: int) -> bytes:
    """A token file of documents in ascending order of their ids, those without an id first."""
    without = sum(i is None for i in doc_ids)
    known = doc_ids[without:]
    least = known[0] if known else 0
    ids = encode_ascending(np.array([i - least for i in known], np.int64))
    ends = encode_ascending(np.cumsum([len(t) // width for t in tokens], dtype=np.int64))
    return b"".join([_HEADER.pack(MAGIC, width, len(doc_ids), without, least, len(ids), len(ends)), ids, ends, *tokens])


class TokenFile:
    """A token file's content: the number of documents is its length, and ``file[i]`` are the token ids of one."""

    def __init__(self, content: bytes):
        view = memoryview(content)
        magic, width, self.size, self._without, self._least, ids, ends = _HEADER.unpack_from(view)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = _HEADER.size
        self._ids, self.ends = Ascending(view[at:at + ids]), Ascending(view[at + ids:at + ids + ends])
        self.tokens = np.frombuffer(view[at + ids + ends:], f"<u{width}")

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> np.ndarray:
        return self.tokens[self.ends[i - 1] if i else 0:self.ends[i]]

    def doc_ids(self) -> list[int | None]:
        return [None] * self._without + [self._least + i for i in self._ids.values().tolist()]


class Encoder(dict):
    """Token ids, as packed bytes, of the parts between ASCII white space that texts had so far.

    It suits byte-level BPE tokenizers that work on lower case and drop white space: these never join
    text across it.  A-Z is lowered before the text is split, so a part is learned once however it is
    written; a text where that could make or break an added token, which is matched as written, keeps
    its case.  A part that is a word and closing marks has the ids of the word and those of the marks.
    New parts are encoded together, with a mark between them that none of them holds.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers
        # Spark already runs one task for each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # Lower-case words need no normalizing and no search for word bounds.
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._added = [t.content.encode().lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        (self._mark,) = self._tokenizer.encode(_MARK.decode(), add_special_tokens=False).ids

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def _learn_together(self, tokenizer, parts: list[bytes]) -> None:
        groups = [parts[i:i + _TOGETHER] for i in range(0, len(parts), _TOGETHER)]
        joined = [(b" " + _MARK + b" ").join(g).decode() for g in groups]
        for group, found in zip(groups, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, f"<u{self.width}")
            marks, data = (np.flatnonzero(ids == self._mark) * self.width).tolist(), ids.tobytes()
            self.update(zip(group, [data[i:j] for i, j in zip([0, *(m + self.width for m in marks)], [*marks, len(data)])]))

    def _learn(self, parts: Iterable[bytes]) -> None:
        closed, words, others = [], set(), set()
        for part in parts:
            found = _WORD_AND_MARKS(part)
            if found:
                word, marks = found.groups()
                words.add(word)
                if marks:
                    closed.append((part, word, marks))
                    others.add(marks)
            elif _MARK in part:
                self[part] = self.packed(self._tokenizer.encode(part.decode(), add_special_tokens=False).ids)
            else:
                others.add(part)
        self._learn_together(self._plain, [w for w in words if w not in self])
        self._learn_together(self._tokenizer, [p for p in others if p not in self])
        self.update([(part, self[word] + self[marks]) for part, word, marks in closed])

    def _parts(self, text: str | None) -> list[bytes]:
        written = (text or "").encode()
        lowered = written.lower()
        return (written if any(token in lowered for token in self._added) else lowered).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text, ``width`` bytes each."""
        if len(self) >= _CACHE_PARTS:
            self.clear()
        split = [self._parts(text) for text in texts]
        self._learn([part for part in set().union(*split) if part not in self])
        return [b"".join(map(self.__getitem__, parts)) for parts in split]


_encoders: dict[str, Encoder] = {}


def _encoder(tokenizer_file: str) -> Encoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _files(documents: Iterable[tuple[int | None, bytes]], width: int, most_ids: int) -> Iterator[tuple[int, bytes]]:
    """The number of token ids and the content of each file of documents in ascending order."""
    doc_ids, tokens, held, least = [], [], 0, None
    for doc_id, ids in documents:
        # Ids in a file are kept as differences that fit a signed integer.
        if held >= most_ids or (least is not None and doc_id - least >= 1 << 62):
            yield held, encode_file(doc_ids, tokens, width)
            doc_ids, tokens, held, least = [], [], 0, None
        least = doc_id if least is None else least
        doc_ids.append(doc_id)
        tokens.append(ids)
        held += len(ids) // width
    if doc_ids:
        yield held, encode_file(doc_ids, tokens, width)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> DataFrame:
    """Write ``docs(doc_id, text, ...)`` as token files in ``folder`` and return ``file``, ``first_token``, ``n_tokens`` of each.

    Names sort in the order of the documents.  A null text is empty, rows without an id come first,
    and repeated rows are documents of their own.  ``folder`` is a path or address that the executors
    can write to.  A task that runs again writes files of other names, and only files in the returned
    list count.
    """
    spark, listed = docs.sparkSession, fresh_dir(docs.sparkSession, "token-file-list")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def write(batches):
        from pyarrow.fs import FileSystem
        from pyspark import TaskContext
        task, encoder = TaskContext.get(), _encoder(tokenizer_file)
        end = encoder.packed([end_id])
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)

        def documents():
            for batch in batches:
                doc_ids = iter(batch.column("doc_id").to_pylist())
                for texts in text_blocks((text.as_py() for text in batch.column("text")), 1 << 20):
                    for ids in encoder.encode(texts):
                        yield next(doc_ids), ids + end

        for number, (n, content) in enumerate(_files(documents(), encoder.width, file_ids)):
            name = f"tokens-{task.partitionId():06d}-{number:06d}-{task.taskAttemptId()}.bin"
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(content)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], names=["file", "n_tokens"])

    # Rows that share an id are ordered, and dealt over tasks, by their texts.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows.repartitionByRange(-(-size // _TASK_BYTES) or 1, *order).sortWithinPartitions(*order).mapInArrow(write, "file string, n_tokens long").write.parquet(listed)
    before = F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    return spark.read.parquet(listed).select("file", F.coalesce(before, F.lit(0)).alias("first_token"), "n_tokens")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every document in the listed token files of ``folder``: ``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens``, ``ids_crc32``, ``ids``.

    ``ids`` are unsigned little-endian 32-bit integers, and the CRC-32 is theirs.
    """
    def decode(batches):
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                found = TokenFile(content.as_buffer())
                edges, doc_ids = np.concatenate(([0], found.ends.values())), found.doc_ids()
                for at in range(0, len(found), 4096):
                    own = edges[at:at + 4097]
                    ids = [found.tokens[a:b].astype("<u4").tobytes() for a, b in zip(own[:-1], own[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(ids)), pa.array(doc_ids[at:at + 4096], pa.int64()), pa.array(own[:-1]), pa.array(ids, pa.binary())],
                                                     names=["file", "doc_id", "at", "ids"])

    contents = spark.read.format("binaryFile").option("pathGlobFilter", "tokens-*.bin").load(folder)
    decoded = contents.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(decode, "file string, doc_id long, at long, ids binary")
    # Figures are taken before the join, so the ids themselves travel only if they are asked for.
    measured = decoded.select("file", "doc_id", "at", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), "ids")
    return measured.join(files.select("file", "first_token"), "file").select("doc_id", (F.col("first_token") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "ids")
