"""Keyed surrogates for personal data in texts.

Each detected entity is replaced by another of the same type and format: letters stay letters of
their script and case, digits stay digits, listed first names keep their gender, and a card
number keeps a valid check digit.  A replacement is a keyed permutation of all entities of one
format.  So equal entities get equal surrogates in every document (coreference), different ones
never share one (distinctness), and no entity stands for itself, without any table of entities.
``surrogate_collisions`` checks that on a corpus.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First names by gender and script, each in alphabetical order.
FIRST_NAMES = (
    ("Alice", "Anna", "Claire", "Emma", "Julia", "Laura", "Maria", "Marie", "Mary", "Nina", "Olivia", "Sara", "Sofia", "Sophie"),
    ("Alexander", "Carlos", "Daniel", "David", "James", "John", "Lucas", "Martin", "Michael", "Paul", "Peter", "Pierre", "Robert", "Thomas"),
    ("Анна", "Екатерина", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Татьяна"),
    ("Александр", "Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Павел", "Сергей"),
)
TITLES = ("Dr", "Frau", "Herr", "Madame", "Monsieur", "Mr", "Mrs", "Ms", "Señor", "Señora", "Г-жа", "Г-н")

#: Characters that may replace each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñß", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
           "αεηιοουω", "βγδζθκλμνξπρστφχψ")
_CLASS = {c: group for group in CLASSES for c in group}
_CLASS |= {c.upper(): group.upper() for group in CLASSES for c in group if len(c.upper()) == 1 and len(group.upper()) == len(group)}
_HEX = {c: group for group in ("0123456789", "abcdef") for c in group}

_NAME = re.compile(r"\b(?P<title>" + "|".join(TITLES) + r")(?P<gap>\.? )(?P<name>[^\W\d_]+(?:[ -](?=[^\W\d_a-zа-я])[^\W\d_]+)?)")
_EMAIL = re.compile(r"[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(
    r"(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?P<phone>\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d[\d -]{4,13}\d)(?!\w)"
    r"|(?<!\w)(?P<phone2>\(\d{3}\) ?\d{3}-\d{4})(?!\w)"
    r"|(?<!\w)(?:(?<!\d[.-])|(?<=\b1-))(?P<phone22>\d{3}-\d{3}-\d{4})(?!\w|-\d)"
    r"|(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<!\w)(?P<secret>(?=[0-9a-fA-F]*\d)[0-9a-fA-F]{32,})(?!\w)"
    r"|(?<!\w)(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<!\w)(?P<card>\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?!\w)"
    r"|(?<!\w)(?P<number>\d{9,12})(?!\w)")
#: What every match of _NUMBERS holds; most texts hold none of it.
_DIGITS = re.compile(r"\d(?:[ ().-]{0,2}\d){3}|[0-9a-fA-F]{32}|[A-Z]{2}\d\d")


class Surrogates:
    """Replacements under one secret key."""

    def __init__(self, key: str):
        self._key = blake2b(key.encode(), digest_size=32).digest()
        self._known: dict[tuple[str, str], str] = {}

    def _number(self, *parts: object) -> int:
        return int.from_bytes(blake2b(repr(parts).encode(), key=self._key, digest_size=16).digest())

    def _permute(self, value: int, size: int, kind: str) -> int:
        """A keyed permutation of ``range(size)`` without fixed points (from two entities on).

        A Feistel network over mixed digits ``left * low + right`` on the part of the range that
        fills whole rows, applied, shifted by a keyed step, and undone.
        """
        if size < 2:
            return value
        low = max(1, int(size ** 0.5))
        rows = size // low

        def turn(x: int, sign: int) -> int:
            if x >= rows * low:
                return x
            left, right = divmod(x, low)
            for step in range(4)[::sign]:
                if step % 2:
                    left = (left + sign * self._number(kind, size, step, right)) % rows
                else:
                    right = (right + sign * self._number(kind, size, step, left)) % low
            return left * low + right

        shift = 1 + self._number(kind, size) % (size - 1)
        return turn((turn(value, 1) + shift) % size, -1)

    def same_format(self, text: str, kind: str, classes: dict[str, str] = _CLASS) -> str:
        """Permute all texts that have the same characters outside the classes, and the same classes inside."""
        value, size = 0, 1
        for c in text:
            if c in classes:
                value, size = value * len(classes[c]) + classes[c].index(c), size * len(classes[c])
        form = "".join(classes[c][0] if c in classes else c for c in text)
        value, out = self._permute(value, size, kind + form), []
        for c in reversed(text):
            if c in classes:
                value, at = divmod(value, len(classes[c]))
                c = classes[c][at]
            out.append(c)
        return "".join(reversed(out))

    def _card(self, text: str) -> str:
        """The digits before the last are permuted; the last stays as far from the check digit as it was."""
        def check(digits: str) -> int:
            return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10

        digits = re.sub(r"\D", "", text)
        made = self.same_format(digits[:-1], "card")
        made += str((check(made) + int(digits[-1]) - check(digits[:-1])) % 10)
        left = iter(made)
        return re.sub(r"\d", lambda _: next(left), text)

    def replace(self, text: str, kind: str) -> str:
        """The surrogate of an entity of one kind."""
        found = self._known.get((kind, text))
        if found is None:
            if len(self._known) > 200_000:
                self._known.clear()
            self._known[kind, text] = found = self._make(text, kind)
        return found

    def _make(self, text: str, kind: str) -> str:
        if kind == "name":
            first, *rest = re.split(r"([ -])", text, maxsplit=1)
            names = next((n for n in FIRST_NAMES if first in n), None)
            if names is None:
                return self.same_format(text, kind)
            first = names[self._permute(names.index(first), len(names), "name" + names[0])]
            return first + "".join(rest[:1]) + (self.same_format(rest[1], "family name") if rest else "")
        if kind == "email":
            name, _, end = text.rpartition(".")
            return f"{self.same_format(name, kind)}.{end}"
        if kind == "ip":
            value = int.from_bytes(bytes(map(int, text.split("."))))
            return ".".join(map(str, self._permute(value, 1 << 32, kind).to_bytes(4)))
        if kind == "phone" and text[0] == "+":
            code = re.match(r"\+\d{1,3}(?=[ (-])|\+\d", text)[0]
            return code + self.same_format(text[len(code):], kind + code)
        if kind == "iban":
            return text[:2] + self.same_format(text[2:], kind + text[:2])
        if kind == "card":
            return self._card(text)
        if kind == "secret":
            # The same secret in capitals gets the same surrogate in capitals.
            made = self.same_format(text.lower(), kind, _HEX)
            return "".join(m.upper() if c.isupper() else m for c, m in zip(text, made))
        return self.same_format(text, kind)

    def rewrite(self, text: str | None) -> tuple[str | None, list[tuple[str, str, str]]]:
        """The text with all entities replaced, and each one's kind, original and surrogate."""
        found: list[tuple[str, str, str]] = []

        def put(kind: str, original: str) -> str:
            made = self.replace(original, kind)
            found.append((kind, original, made))
            return made

        if not text:
            return text, found
        if "@" in text:
            text = _EMAIL.sub(lambda m: put("email", m[0]), text)
        if _DIGITS.search(text):
            emails = {made for _, _, made in found}
            text = _NUMBERS.sub(lambda m: m[0] if any(m[0] in e for e in emails) else put(m.lastgroup.rstrip("2"), m[0]), text)
        if any(title in text for title in TITLES):
            text = _NAME.sub(lambda m: m["title"] + m["gap"] + put("name", m["name"]) if m["name"][0].isupper() else m[0], text)
        return text, found


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with its personal data replaced in ``text``; all other columns, and texts without any, stay as they are."""
    def rewrite(batches):
        surrogates = Surrogates(key)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([surrogates.rewrite(t)[0] for t in batch.column(at).to_pylist()], pa.string()))

    return docs.mapInArrow(rewrite, docs.schema)


def entities(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``kind``, ``original`` (a keyed digest), ``surrogate``: one row for each detected entity."""
    def find(batches):
        surrogates = Surrogates(key)
        for batch in batches:
            rows = [(doc_id, kind, blake2b(original.encode(), key=surrogates._key, digest_size=16).hexdigest(), made)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for kind, original, made in surrogates.rewrite(text)[1]]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string(), pa.string()))],
                                             names=["doc_id", "kind", "original", "surrogate"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, "doc_id long, kind string, original string, surrogate string")


def surrogate_collisions(found: DataFrame) -> DataFrame:
    """Surrogates that stand for several originals, or originals with several surrogates; empty if all is well."""
    pairs = found.select("kind", "original", "surrogate").distinct()
    shared = pairs.groupBy("kind", F.col("surrogate").alias("value")).count()
    torn = pairs.groupBy("kind", F.col("original").alias("value")).count()
    return shared.unionByName(torn).where("count > 1")
