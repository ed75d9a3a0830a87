"""Keyed surrogates for personal data in texts.

Every detected entity is replaced by another of its kind: an e-mail address by an address, a card
number by one with the same check-digit state, a first name by one of the same gender and script.
A surrogate is the successor of its original on a keyed cycle through all values of the same
format. That makes replacement one to one, so that different people stay different and the same
person stays the same in every document, and no value is its own surrogate. The values need no
shared table: each task computes the same answer from the key.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator, Set
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cardaudit.llm.storage import free_name
from cardaudit.llm.words import slices

# First names by gender and script, and the titles that show a name and its bearer's gender.
FIRST_NAMES = {
    ("f", "latin"): "Alice Anna Camille Carmen Clara Elena Elizabeth Emma Greta Helen Ines Jana Jennifer "
    "Julia Laura Linda Lucie Maria Martha Mary Nina Olivia Patricia Paula Petra Rosa Sara Sarah Sofia Susan Ursula",
    ("m", "latin"): "Adam Albert Bruno Carlos Charles David Diego Emil Felix George Hans Hugo Ivan Jack "
    "James John Jonas Joseph Karl Louis Lucas Marco Martin Michael Oscar Paul Peter Richard Robert Thomas William",
    ("f", "cyrillic"): "Анна Вера Галина Дарья Елена Ирина Мария Нина Ольга Софья Татьяна Юлия",
    ("m", "cyrillic"): "Алексей Борис Виктор Дмитрий Иван Игорь Михаил Николай Олег Павел Сергей Юрий",
}
TITLES = (
    "Mrs Ms Miss Madame Mme Frau Señora Sra Госпожа Г-жа Mr Sir Monsieur Herr Señor Sr Господин Г-н Dr Prof"
)

# What follows a first name in the names of places, institutions and honours.
PLACES = frozenset(
    "Avenue Award Bay Beach Boulevard Bridge City College County Creek Hospital Island Mountain "
    "Museum Prize River Road School Square Station Street University".split()
)

# Characters that may stand for each other; a format is a sequence of such classes.
_CLASSES = (
    "0123456789", "bcdfghjklmnpqrstvwxyz", "aeiou", "BCDFGHJKLMNPQRSTVWXYZ", "AEIOU",
    "бвгджзклмнпрстфхцчшщ", "аеёиоуыэюя", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "АЕЁИОУЫЭЮЯ",
    "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
)
_CLASS = {char: chars for chars in _CLASSES for char in chars}

_HEX = {char: chars for chars in ("0123456789", "abcdef", "ABCDEF") for char in chars}
_NAMES = {name: group for group, names in FIRST_NAMES.items() for name in names.split()}
_NAME = r"[A-ZÀ-ÖØ-ÞČĆĐŁŚŠŹŻŽА-ЯЁ][^\W\d_]+"
_ENTITIES = re.compile(
    r"(?P<email>[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
    r"|(?P<secret>(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b\s*[=:]\s*[\"']?)"
    r"(?P<value>[A-Za-z0-9+/_!$%&*-]{6,}))"
    r"|(?P<hex>\b(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,})\b)"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<card>(?<!\d)(?:\d{4}[ -]){3}\d{1,7}(?!\d)|(?<!\d)\d{13,19}(?!\d))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{2,4})(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    r"|(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])|(?<![\w.,/-])0[1-9]\d{8,9}(?![\w/-]))"
)
_MARK, _BLANK, _REACH = re.compile(r"[0-9@=:]"), re.compile(r"\s"), 80
_TITLED = re.compile(
    rf"\b(?:{'|'.join(TITLES.split())})\b\.? (?P<first>{_NAME})(?: (?P<last>{_NAME}))?"
)
_TITLE_WORDS = [f"{title}{end}" for title in TITLES.split() for end in (" ", ". ")]
_PAIR = re.compile(rf"\b(?P<first>{_NAME})(?= (?P<last>{_NAME}))")
_CAPITALISED = re.compile(rf"\b{_NAME}")

# Endings of surnames, which show their bearer's gender, and the case endings that may follow.
_SURNAME = re.compile(
    r"(?P<stem>[^\W\d_]{2,}?)(?P<ending>(?P<own>ов|ев|ёв|ин|ын)(?:а|у|ым|ом|е|ой|ы|ых|ыми)?"
    r"|(?P<long>ск|цк)(?:ий|ая|ого|ой|ому|им|ом|ую|ие|их)|son|sen|mann?|berg|ez|ov[aá]?|sk[aiy])"
)
_CASES = {"": ("а", "у", "ом", "е"), "й": ("я", "ю", "ем", "е"), "ь": ("я", "ю", "ем", "е"),
          "а": ("ы", "у", "ой", "е"), "я": ("и", "ю", "ей", "е")}


def _cases(name: str) -> tuple[str, ...]:
    """A Russian first name in its other cases, always in the same order."""
    ending = name[-1] if name[-1] in _CASES else ""
    stem = "Павл" if name == "Павел" else name[: len(name) - len(ending)]
    return tuple(stem + case for case in _CASES[ending])


_CASE = {
    form: (name, case) for name, (_, script) in _NAMES.items() if script == "cyrillic"
    for case, form in enumerate(_cases(name)) if form not in _NAMES
}


def _plain(name: str) -> str:
    """What all forms of a name have in common: its case and, for capitals, its spelling."""
    if len(name) > 2 and name.isupper():
        name = name.capitalize()
    if name in _NAMES:
        return name
    if name in _CASE:
        return _CASE[name][0]
    match = _SURNAME.fullmatch(name)
    core = match and (match["own"] or match["long"])
    return match["stem"] + core if core else name


def _names(text: str, known: Set[str] = frozenset()) -> list[tuple[int, int, str]]:
    """Names after a title or with a known first name, and all other mentions of the same names."""
    kinds: dict[str, str] = {}
    if any(title in text for title in _TITLE_WORDS):
        for match in _TITLED.finditer(text):
            first, last = _plain(match["first"]), match["last"]
            kinds.setdefault(first, "first name" if last or first in _NAMES else "last name")
            if last:
                kinds.setdefault(_plain(last), "last name")
    for match in _PAIR.finditer(text):
        first, last = _plain(match["first"]), match["last"]
        if (first in _NAMES or first in known) and last not in PLACES:
            kinds.setdefault(first, "first name")
            kinds.setdefault(_plain(last), "last name")
    if not kinds:
        return []
    places = {m.start() for m in _PAIR.finditer(text) if m["last"] in PLACES}
    named = ((match, kinds.get(_plain(match[0]))) for match in _CAPITALISED.finditer(text))
    return [(*match.span(), kind) for match, kind in named if kind and match.start() not in places]


def _titled_names(docs: DataFrame, text_col: str, documents: int) -> DataFrame:
    """``(name, count)`` of the first names between a title and a surname in so many documents."""
    titled = rf"\b(?:{'|'.join(TITLES.split())})\b\.? ({_NAME}) {_NAME}".replace("[^\\W\\d_]", "\\p{L}")
    text = F.col(f"`{text_col}`").cast("string")
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?U){titled}"), F.lit(1)))
    return docs.select(F.explode(found).alias("name")).groupBy("name").count().where(F.col("count") >= documents)


def titled_first_names(docs: DataFrame, text_col: str = "text", documents: int = 2, most: int = 50_000) -> frozenset[str]:
    """First names that stand between a title and a surname in several documents.

    They show names also where no title stands. All documents are counted; the ``most`` frequent names
    are returned, which bounds what each task gets. ``with_rarer_names`` has the others.
    """
    names = _titled_names(docs, text_col, documents)
    return frozenset(row["name"] for row in names.orderBy(F.desc("count"), "name").limit(most).collect())


def with_rarer_names(
    docs: DataFrame, known: Set[str], names_col: str, text_col: str = "text", documents: int = 2
) -> DataFrame:
    """Add ``names_col``: of the first names after titles that are not ``known``, those in the row's text.

    They are joined to the texts that have them, however many there are. Rows meet by a hash of the
    text; where two texts share one, each gets the other's names too, which are names all the same.
    """
    taken = docs.sparkSession.createDataFrame([(name,) for name in known], "name string")
    rarer = _titled_names(docs, text_col, documents).select("name").join(F.broadcast(taken), "name", "left_anti")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                rows = batch.slice(first, last - first)
                found = [
                    (of, name) for of, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()) if text
                    for name in {_plain(match["first"]) for match in _PAIR.finditer(text)}
                ]
                of, names = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(of, pa.int64()), pa.array(names, pa.string())], names=["of", "name"])

    key, of = F.xxhash64(F.col(f"`{text_col}`")), free_name(docs.columns, "of")
    texts = docs.select(key.alias("of"), F.col(f"`{text_col}`").cast("string").alias("text"))
    found = texts.mapInArrow(pairs, "of long, name string").join(rarer, "name")
    found = found.groupBy("of").agg(F.collect_set("name").alias(names_col)).withColumnRenamed("of", of)
    return docs.withColumn(of, key).join(found, of, "left").select(*(F.col(f"`{c}`") for c in docs.columns), names_col)


def _round(key: bytes, label: str, n: int, value: int) -> int:
    digest = hashlib.blake2b(f"{label}|{n}|{value}".encode(), key=key, digest_size=16).digest()
    return int.from_bytes(digest, "big")


def _shuffled(value: int, size: int, key: bytes, label: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``, or its inverse: a Feistel network that is applied
    again while it leaves the range."""
    side = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for n in reversed(range(6)) if back else range(6):
            if back:
                left, right = (right - _round(key, label, n, left)) % side, left
            else:
                left, right = right, (left + _round(key, label, n, right)) % side
        value = left * side + right
        if value < size:
            return value


def _successor(value: int, size: int, key: bytes, label: str) -> int:
    """The next value on a keyed cycle through all of ``range(size)``."""
    if size < 2:
        return value
    return _shuffled((_shuffled(value, size, key, label) + 1) % size, size, key, label, back=True)


def _same_format(text: str, key: bytes, kind: str, fits: Callable[[str], bool] = lambda _: True) -> str:
    """The next text on the cycle whose characters are of the same classes and that ``fits``."""
    classes = _HEX if kind == "secret" and all(char in _HEX for char in text) else _CLASS
    alphabets = [classes.get(char, char) for char in text]
    size = math.prod(map(len, alphabets))
    label = kind + "|" + "".join(a[0] for a in alphabets)
    value = 0
    for char, alphabet in zip(text, alphabets):
        value = value * len(alphabet) + alphabet.index(char)
    while True:
        value = _successor(value, size, key, label)
        rest, chars = value, []
        for alphabet in reversed(alphabets):
            rest, at = divmod(rest, len(alphabet))
            chars.append(alphabet[at])
        made = "".join(reversed(chars))
        if made == text or fits(made):
            return made


def _luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def _surname(name: str, key: bytes) -> str:
    """Another stem before the same ending, so that gender and case stay."""
    match = _SURNAME.fullmatch(name)
    return _same_format(match["stem"], key, "stem") + match["ending"] if match else _same_format(name, key, "last name")


def _first_name(name: str, key: bytes) -> str:
    if name in _CASE:
        own, case = _CASE[name]
        return _cases(_first_name(own, key))[case]
    group = _NAMES.get(name)
    if group is None:
        return _same_format(name, key, "name", lambda made: made not in _NAMES)
    names = FIRST_NAMES[group].split()
    return names[_successor(names.index(name), len(names), key, "|".join(group))]


@lru_cache(maxsize=100_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement for an entity, the same wherever it occurs."""
    if kind == "email":
        local, _, domain = text.rpartition("@")
        name, _, ending = domain.rpartition(".")
        return _same_format(f"{local}@{name}", key, kind) + "." + ending
    if kind == "ip":
        value = 0
        for part in text.split("."):
            value = value * 256 + int(part)
        value = _successor(value, 2**32, key, kind)
        return ".".join(str(value >> shift & 255) for shift in (24, 16, 8, 0))
    if kind == "card":
        valid = _luhn(text)
        return _same_format(text, key, kind, lambda made: _luhn(made) == valid)
    if kind == "phone" and text.startswith("+"):
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
        return code + _same_format(text[len(code) :], key, kind + code)
    if kind == "iban":
        return text[:2] + _same_format(text[2:], key, kind + text[:2])
    if kind in ("first name", "last name"):
        replace = _first_name if kind == "first name" else _surname
        return replace(text.capitalize(), key).upper() if len(text) > 2 and text.isupper() else replace(text, key)
    return _same_format(text, key, kind)


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that can hold an entity of ``_ENTITIES``: those around digits, @, = and colons."""
    done = 0
    while mark := _MARK.search(text, done):
        start = max(done, text.rfind(" ", 0, max(0, mark.start() - _REACH)) + 1)
        end = mark.end()
        while mark and mark.start() < end + _REACH:
            end = mark.end()
            mark = _MARK.search(text, end)
        space = _BLANK.search(text, end + _REACH)
        done = space.start() if space else len(text)
        yield start, done


def entities(text: str, known: Set[str] = frozenset()) -> list[tuple[int, int, str]]:
    """Start, end and kind of every entity, in order and without overlaps.

    ``known`` are first names beside the listed ones. A number of 13 to 19 digits in a row is a card
    number only with a valid check digit, and a short secret needs a digit or an equals sign.
    """
    found = []
    for low, high in _stretches(text):
        for match in _ENTITIES.finditer(text, low, high):
            kind = match.lastgroup
            if kind == "card" and match[0].isdigit() and not _luhn(match[0]):
                continue
            if kind == "secret":
                if len(match["value"]) < 12 and "=" not in match[0] and not any(map(str.isdigit, match["value"])):
                    continue
                found.append((*match.span("value"), kind))
            else:
                found.append((*match.span(), "secret" if kind == "hex" else kind))
    found += _names(text, known)
    found.sort(key=lambda entity: (entity[0], -entity[1]))  # a name can begin an address
    return [e for i, e in enumerate(found) if i == 0 or e[0] >= max(x[1] for x in found[max(0, i - 4) : i])]


def replace_entities(text: str, key: bytes, known: Set[str] = frozenset()) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with surrogates, and where the originals stood."""
    spans = entities(text, known)
    parts, done = [], 0
    for start, end, kind in spans:
        parts += [text[done:start], surrogate(kind, text[start:end], key)]
        done = end
    return "".join([*parts, text[done:]]), spans


_SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("kind", T.StringType()),
]))


def pseudonymised(
    docs: DataFrame, key: str, text_col: str = "text", spans_col: str | None = "entities",
    first_names: Set[str] = frozenset(), names_col: str | None = None,
) -> DataFrame:
    """Replace personal data in every text; all other columns stay.

    ``spans_col`` names a new column with the replaced spans (code points of the original text), or
    None for no such column. Null and empty texts stay as they are. The same ``key`` gives the same
    surrogates in every run, and whoever has it can trace them back, so keep it secret or make a new one
    for each run. ``first_names`` are known beside the listed ones, as from ``titled_first_names``, and
    those in the column ``names_col`` in their own row; that column is dropped. Where ``docs`` has a column named
    ``spans_col``, the new one gets underscores behind its name.
    """
    kept = [at for at, name in enumerate(docs.columns) if name != names_col]
    fields = [docs.schema.fields[at] for at in kept]
    spans_col = spans_col and free_name([field.name for field in fields], spans_col)
    where = [field.name for field in fields].index(text_col)
    added = [T.StructField(spans_col, _SPANS)] if spans_col else []
    schema = T.StructType([*fields, *added])
    arrow, secret = to_arrow_schema(schema), hashlib.blake2b(key.encode()).digest()
    names = docs.sparkSession.sparkContext.broadcast(first_names)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            more = batch.column(batch.schema.names.index(names_col)) if names_col else pa.nulls(len(batch))
            batch = batch.select(kept)
            for first, last in slices(batch.column(where)):
                part = batch.slice(first, last - first)
                texts, spans = [], []
                for text, own in zip(part.column(where).to_pylist(), more.slice(first, last - first).to_pylist()):
                    known = names.value.union(own) if own else names.value
                    made, found = (text, []) if not text else replace_entities(text, secret, known)
                    texts.append(made)
                    spans.append([{"start": s, "end": e, "kind": k} for s, e, k in found])
                columns = list(part.columns)
                columns[where] = pa.array(texts, arrow.field(where).type)
                if spans_col:
                    columns.append(pa.array(spans, arrow.field(-1).type))
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.mapInArrow(replace, schema)


def entity_conflicts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Surrogates that stand for several originals, and originals with several surrogates.

    Both tables have ``(kind, place, value)`` rows, one for each entity; a right run has no conflict.
    """
    pairs = before.toDF("kind", "place", "original").join(after.toDF("kind", "place", "surrogate"), ["kind", "place"])
    pairs = pairs.select("kind", "original", "surrogate").distinct()
    shared = pairs.groupBy("kind", "surrogate").count().where("count > 1").select("kind", F.col("surrogate").alias("value"))
    split = pairs.groupBy("kind", "original").count().where("count > 1").select("kind", F.col("original").alias("value"))
    return shared.union(split)
