"""Language of every word, and of whole texts, by a linear-chain conditional random field.

Each word scores every language by its byte n-grams (those at its edges are its affixes) and by
the whole word (a learned lexicon).  Learned transitions say how readily a text switches language.
Forward-backward gives each word's language shares given the whole text, so code-switched passages
are labelled word by word; the text's language is the one with the largest mean share.

The field is trained on the driver from a bounded sample of labelled texts, spliced so that the
sequences switch languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktally.llm.samples import hashed_sample_of_each
from ticktally.llm.shingles import mix, text_blocks, word_hashes

#: Labelled texts that the field learns from; a bound on the driver's work, whatever the corpus.
SAMPLE_TEXTS = 1000
#: Their total size; a bound on the driver's memory, however long the texts are.
SAMPLE_BYTES = 8_000_000
FEATURE_BITS = 18
ORDERS = (2, 3, 4)
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_WORDS_AT_ONCE = 400_000
#: Distinct words whose features are weighed together.
_EMITTED_AT_ONCE = 20_000

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words:
    """The words of some texts: number of the distinct word at each place, and the distinct words' features."""

    def __init__(self, texts: list[str | None]):
        coded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
        data = b" " + b" ".join(coded) + b" "
        starts, hashes = word_hashes(data)
        self.lengths = np.diff(np.searchsorted(starts, np.concatenate(([1], 1 + np.cumsum([len(c) + 1 for c in coded])))))
        self.hashes, first, self.number = np.unique(hashes, return_index=True, return_inverse=True)
        array = np.frombuffer(data, np.uint8)
        begin = starts[first]
        space = np.flatnonzero(np.isin(array, [0x20, *range(9, 14)]))
        end = space[np.searchsorted(space, begin)]
        letters = np.concatenate(([0], np.cumsum(_IS_LETTER[array])))
        self.plain = letters[end] == letters[begin]
        self._data, self._begin, self._size = array, begin, end - begin

    def marks(self) -> np.ndarray:
        """Each distinct word's symbols and digits, in any order, as one number (0: only letters)."""
        codes = np.where(_IS_LETTER, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64)))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(codes[self._data], dtype=np.uint64)))
        return sums[self._begin + self._size] - sums[self._begin]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashed feature numbers of all distinct words in a row, and how many each word has."""
        sizes = [np.maximum(self._size + 3 - order, 0) for order in ORDERS]
        count = sum(sizes) + 1
        out = np.empty(count.sum(), np.uint64)
        at = np.cumsum(count) - count
        out[at] = self.hashes
        at = at + 1
        edge = self._data.copy()
        edge[np.isin(edge, range(9, 14))] = 0x20
        for order, size in zip(ORDERS, sizes):
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            place = np.repeat(self._begin - 1, size) + inner
            code = np.full(len(place), order, np.uint64)
            for k in range(order):
                code = code << np.uint64(8) | edge[place + k]
            out[np.repeat(at, size) + inner] = code
            at = at + size
        return (mix(out) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), count


class Field:
    """The trained field: languages, feature weights and transitions (all in log space)."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.weights, self.moves = languages, weights, moves

    def emissions(self, words: Words) -> np.ndarray:
        """Each distinct word's scores; words without letters say nothing."""
        features, count = words.features()
        if not len(count):
            return np.zeros((0, len(self.languages)))
        found, ends = np.empty((len(count), len(self.languages))), np.cumsum(count)
        for first in range(0, len(count), _EMITTED_AT_ONCE):
            part = slice(first, first + _EMITTED_AT_ONCE)
            begin = ends[part] - count[part]
            found[part] = np.add.reduceat(self.weights[features[begin[0]:ends[part][-1]]], begin - begin[0], axis=0)
        found /= np.sqrt(count)[:, None]
        found[words.plain] = 0
        return found

    def shares(self, emissions: np.ndarray, number: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of each language by forward-backward; also the pair sums for training.

        All texts advance together, longest first, so a step handles every text that is that long.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        size = lengths[order]
        move = np.exp(self.moves)
        word = np.exp(emissions - emissions.max(axis=1, keepdims=True, initial=-np.inf))[number]
        forward, k = np.empty_like(word), len(self.languages)
        longest = int(size[0]) if len(size) else 0
        alive = np.searchsorted(-size, -np.arange(longest), side="left")
        state = np.full((len(size), k), 1.0 / k)
        for t in range(longest):
            at = starts[:alive[t]] + t
            state = (state[:alive[t]] @ move if t else state[:alive[t]]) * word[at]
            state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        out, pairs = np.empty_like(word), np.zeros((k, k))
        back = np.ones((len(size), k))
        for t in range(longest - 1, -1, -1):
            n = alive[t]
            at = starts[:n] + t
            if t + 1 < longest:
                m = alive[t + 1]
                after = back[:m] * word[at[:m] + 1]
                both = forward[at[:m]].T @ (after / ((forward[at[:m]] @ move) * after).sum(axis=1, keepdims=True))
                pairs += both * move
                back[:m] = after @ move.T
                back[:m] /= back[:m].sum(axis=1, keepdims=True)
            share = forward[at] * back[:n]
            out[at] = share / share.sum(axis=1, keepdims=True)
        return out, pairs


def _spliced(number: np.ndarray, lengths: np.ndarray, labels: np.ndarray, rng: np.random.Generator, words: int = 300_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences of one to three runs of whole words from different texts, with each word's label."""
    starts = np.cumsum(lengths) - lengths
    used = np.flatnonzero(lengths)
    places, sizes, total = [], [], 0
    while total < words:
        runs = []
        for doc in rng.choice(used, rng.integers(1, 4)):
            size = min(int(rng.integers(4, 25)), int(lengths[doc]))
            runs.append(np.arange(size) + starts[doc] + rng.integers(0, lengths[doc] - size + 1))
        places.append(np.concatenate(runs))
        sizes.append(len(places[-1]))
        total += sizes[-1]
    places = np.concatenate(places)
    return number[places], np.array(sizes), np.repeat(labels, lengths)[places]


def train(texts: list[str], labels: list[str], passes: int = 20, seed: int = 7) -> Field | None:
    """Fit the field by gradient steps of its log likelihood; None without any labelled word."""
    words = Words(texts)
    languages = sorted(set(labels))
    if not len(words.number):
        return None
    rng, k = np.random.default_rng(seed), len(languages)
    number, lengths, label = _spliced(words.number, words.lengths, np.searchsorted(languages, labels), rng)
    features, count = words.features()
    owner = np.repeat(np.arange(len(count)), count)
    field = Field(languages, np.zeros((1 << FEATURE_BITS, k)), np.log(np.full((k, k), 0.1 / k) + 0.9 * np.eye(k)))
    cells = len(words.hashes)
    truth = np.column_stack([np.bincount(number[label == c], minlength=cells) for c in range(k)]).astype(float)
    inside = np.ones(len(number), bool)
    inside[np.cumsum(lengths) - 1] = False
    steps = np.flatnonzero(inside)
    moved = np.zeros((k, k))
    np.add.at(moved, (label[steps], label[steps + 1]), 1)
    squares, move_squares = np.full_like(field.weights, 1e-6), np.full((k, k), 1e-6)
    for _ in range(passes):
        share, pairs = field.shares(field.emissions(words), number, lengths)
        gap = truth - np.column_stack([np.bincount(number, share[:, c], minlength=cells) for c in range(k)])
        gap[words.plain] = 0
        gap /= np.sqrt(count)[:, None]
        slope = np.column_stack([np.bincount(features, gap[owner, c], minlength=1 << FEATURE_BITS) for c in range(k)]) - 0.1 * field.weights
        squares += slope ** 2
        field.weights += 0.5 * slope / np.sqrt(squares)
        slope = moved - pairs
        move_squares += slope ** 2
        field.moves = field.moves + 0.2 * slope / np.sqrt(move_squares)
    field.moves = field.moves - np.log(np.exp(field.moves).sum(axis=1, keepdims=True))
    return field


def fit(docs: DataFrame, learn: Column, sample_texts: int = SAMPLE_TEXTS) -> Field | None:
    """A field from about ``sample_texts`` labelled rows of ``docs(doc_id, text, lang)``, with every language that has a letter.

    Each language gives the same number of texts, chosen by hash, or all if it has fewer.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = hashed_sample_of_each(labelled.select("doc_id", "text", "lang"), "lang", sample_texts, SAMPLE_BYTES, "language")
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def text_shares(field: Field, texts: list[str | None]) -> np.ndarray:
    """Mean language shares over each text's words with letters (zeros where there are none)."""
    words = Words(texts)
    out = np.zeros((len(texts), len(field.languages)))
    emissions = field.emissions(words)
    order = np.argsort(words.lengths, kind="stable")
    starts = np.cumsum(words.lengths) - words.lengths
    for part in np.split(order, np.flatnonzero(np.diff(np.cumsum(words.lengths[order]) // _WORDS_AT_ONCE)) + 1):
        part = part[words.lengths[part] > 0]
        if not len(part):
            continue
        lengths = words.lengths[part]
        first = np.cumsum(lengths) - lengths
        number = words.number[np.arange(lengths.sum()) + np.repeat(starts[part] - first, lengths)]
        share, _ = field.shares(emissions, number, lengths)
        share[words.plain[number]] = 0
        out[part] = np.add.reduceat(share, first, axis=0)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-300)


def batch_shares(field: Field, texts: list[str | None]) -> np.ndarray:
    """``text_shares`` in blocks of bounded size; texts of like length share a block, and so the steps along them."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""))
    out = np.zeros((len(texts), len(field.languages)))
    if texts:
        out[order] = np.concatenate([text_shares(field, block) for block in text_blocks([texts[i] for i in order])])
    return out


def identify(docs: DataFrame, field: Field | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its share, 0 to 1); only ``text`` is read.

    A text that is null or has no letter, and every text without a field, is ``und`` with score 0.
    Columns named like the two are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def predict(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            named, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if shared.value is not None:
                shares = batch_shares(shared.value, texts)
                read = np.array([bool(t and _LETTER.search(t)) for t in texts], bool)
                named[read] = np.array(shared.value.languages, object)[shares.argmax(axis=1)[read]]
                score[read] = shares.max(axis=1)[read]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(named, pa.string()), pa.array(np.clip(score, 0, 1))],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", lang_pred string, score double")
