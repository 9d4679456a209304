"""Personal data replaced by made-up data of the same kind.

Every distinct entity gets one surrogate, derived from it with a secret key, so mentions of one person
or account stay linked within and across documents.  A surrogate keeps the form of each mention:
digits stay digits, letters keep their case and script, names keep their gender.  Two entities never
share a surrogate, and none equals an entity that occurs in the texts.

People are found by a title before their name.  Each part of a name is an entity of its own, so
"Mr John Smith", "Mr Smith" and a mere "Smith" in the same document stay linked.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.session import materialize

MALE, FEMALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н|г-н", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|г-жа"
UPPER = "A-ZÀ-ÞА-ЯЁ" + "".join(chr(c) for c in range(0x100, 0x250) if chr(c).isupper())
PARTICLES = "van|von|der|den|de|del|della|di|da|dos|du|la|le|ter|zu|bin|al|el|y"  # stay as they are
WORD = rf"(?:[{UPPER}]['’])?[{UPPER}][^\W\d_]+(?:['’][{UPPER}][^\W\d_]+)*"
PART = rf"(?!(?:{MALE}|{FEMALE})\b){WORD}(?:-{WORD})*"
NAME = rf"(?:(?:{PARTICLES}|(?:[{UPPER}]\.)+|{PART})\ ){{0,6}}{PART}"
ENTITY = re.compile(rf"""
    (?P<email>(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?<![\w.])(?P<ip>(?:\d{{1,3}}\.){{3}}\d{{1,3}})(?!\.?\d)
  | (?<!\w)(?P<account>\d(?:[ -]?\d){{12,18}})(?!\w)
  | (?<!\w)(?P<phone>(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)\ ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}|\+\d(?:[ -]?\d){{8,13}})(?!\w)
  | (?<!\w)(?P<social>\d{{3}}-\d{{2}}-\d{{4}})(?!\w)
  | (?<!\w)(?i:token|secret|password|passwd|api[_-]?key)\s*[=:]\s*["']?(?P<secret>(?=[_+/.-]*[^\W_])[\w+/.-]{{8,}})
  | (?<!\w)(?:{MALE})\.?\ (?P<male>{NAME})
  | (?<!\w)(?:{FEMALE})\.?\ (?P<female>{NAME})
""", re.VERBOSE)
ATTEMPTS = 100  # to find a surrogate that nothing else has
MAYBE = re.compile(rf"[0-9@]|(?:token|secret|password|passwd|key)\s*[=:]|\b(?:{MALE}|{FEMALE})\b", re.IGNORECASE)

#: First names by gender and script, and syllables of last names by script.
FIRST = {("male", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul".split(),
         ("female", "latin"): "Ada Bella Clara Dora Emma Flora Greta Hanna Ida Julia Karla Lea Marta Nora Olga Paula".split(),
         ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл".split(),
         ("female", "cyrillic"): "Анна Вера Галина Дарья Елена Ирина Ксения Мария".split()}
LAST = {"latin": "ba den fel gor har kin lam mor nel par ros sten tal ver win zel".split(),
        "cyrillic": "ба вер гор дан зим кол лен мар нов пет рос сав тар фед хар ков".split()}


def _normal(kind: str, value: str) -> str:
    """The same for all spellings of one entity."""
    if kind in ("account", "phone", "social"):
        return re.sub(r"\D", "", value)
    return value if kind == "secret" else value.casefold()


def _stream(key: bytes, *parts: object):
    """Endless pseudo-random bytes that only the key's holder can derive."""
    seed = hashlib.blake2b("\0".join(map(str, parts)).encode(), key=key).digest()
    turn = 0
    while True:
        yield from hashlib.blake2b(seed + turn.to_bytes(4, "big"), key=key).digest()
        turn += 1


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """A replacement for a normalised entity; another attempt gives another one."""
    stream = _stream(key, kind, value, attempt)
    if kind in ("male", "female", "last"):
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        more = 3 + attempt // 4 if kind == "last" else attempt  # there are few first names, so others are made from them
        syllables = "".join(LAST[script][next(stream) % 16] for _ in range(more))
        if kind == "last":
            return syllables.capitalize()
        first = FIRST[kind, script]
        return first[next(stream) % len(first)] + syllables
    if kind == "ip":  # addresses of private networks, which lead nowhere
        return ".".join(["10", *[str(next(stream)) for _ in range(3)]])
    if kind == "email":
        local, _, _ = value.partition("@")
        return _letters(local, stream) + "@" + _letters("mail", stream) + ".example." + ("com", "net", "org")[next(stream) % 3]
    if kind in ("account", "phone"):  # the first digit tells the issuer or country
        found = value[0] + _letters(value[1:], stream)
        valid = kind == "account" and _check_sum(value) == 0
        return found[:-1] + str(-_check_sum(found[:-1] + "0") % 10) if valid else found
    more = "a0" * (attempt // 8) if kind == "secret" else ""  # short ones may have no free value of their length
    return _letters(value + more, stream)


def _check_sum(digits: str) -> int:
    """0 for numbers whose last digit is right by the Luhn formula."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _letters(value: str, stream) -> str:
    """Other digits and letters in the same places; hexadecimal values stay so."""
    small = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", value) else "abcdefghijklmnopqrstuvwxyz"
    return "".join(str(next(stream) % 10) if c.isdigit() else
                   (small.upper() if c.isupper() else small)[next(stream) % len(small)] if c.isalpha() else c for c in value)


def _written(kind: str, mention: str, replacement: str) -> str:
    """The replacement in the form of a mention."""
    if kind in ("account", "phone", "social"):
        digits = iter(replacement)
        return re.sub(r"\d", lambda _: next(digits), mention)
    if kind in ("male", "female") and mention.endswith("."):
        return replacement[0] + "."
    return replacement.upper() if kind != "secret" and mention.isupper() and len(mention) > 1 else replacement


def _name_parts(name: str, begin: int, gender: str) -> list[tuple[int, int, str, str]]:
    """Begin, end, kind and text of each part of a name that stands at ``begin``; the last word is the last name."""
    last = name.rfind(" ") + 1
    return [(begin + m.start(), begin + m.end(), "last" if m.start() >= last else gender, m[0])
            for m in re.finditer(r"[^ -]+", name) if not re.fullmatch(PARTICLES, m[0])]


def _entities(text: str) -> list[tuple[int, int, str, str, int]]:
    """Begin, end, kind and text of all entities, and where the mention begins that each is a part of."""
    found, names = [], {}
    for match in ENTITY.finditer(text):
        kind, (begin, end) = match.lastgroup, match.span(match.lastgroup)
        parts = _name_parts(match[kind], begin, kind) if kind in ("male", "female") else [(begin, end, kind, match[kind])]
        found += [(*part, begin) for part in parts]
        if kind in ("male", "female"):
            for _, _, of, part in parts:
                if not part.endswith(".") and names.get(part.casefold()) != "last":
                    names[part.casefold()] = of
    if not names:
        return found
    more, taken, last = [], 0, (-2, 0)
    for match in re.finditer(WORD, text):  # names without a title
        begin, end = match.span()
        while taken < len(found) and found[taken][1] <= begin:
            taken += 1
        free = taken == len(found) or found[taken][0] >= end
        if free and match[0].casefold() in names and not (text[begin - 1:begin].isalnum() or text[end:end + 1].isalnum()):
            mention = last[1] if last[0] == begin - 1 and text[begin - 1] in " -" else begin
            more.append((begin, end, names[match[0].casefold()], match[0], mention))
            last = end, mention
    return sorted(found + more)


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``begin``, ``end``, ``kind``, ``mention``, ``value`` (normalised) and ``whole`` of all entities.

    Parts of one name have the same ``whole``, the place where it begins.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                for begin, end, kind, mention, whole in _entities(text) if MAYBE.search(text) else ():
                    rows.append((doc_id, begin, end, kind, mention, _normal(kind, mention), whole))
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)

    names = ["doc_id", "begin", "end", "kind", "mention", "value", "whole"]
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, begin int, end int, kind string, mention string, value string, whole int")


def assign_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``replacement`` of distinct entities.

    Where several get the same replacement, or one that occurs as an entity of any kind, all but the first
    try again until none clashes.  After ``ATTEMPTS`` an error says so.
    """
    def derive(batches):
        for batch in batches:
            kinds, entities, attempts = (c.to_pylist() for c in batch.columns)
            found = [surrogate(key, *row) for row in zip(kinds, entities, attempts)]
            normal = [_normal(kind, r) for kind, r in zip(kinds, found)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(normal, pa.string())],
                                             ["kind", "value", "attempt", "replacement", "normal"])

    schema = "kind string, value string, attempt int, replacement string, normal string"
    real = values.select(F.col("value").alias("normal"), F.lit(True).alias("taken")).distinct()
    state = materialize(values.select("kind", "value", F.lit(0).alias("attempt")).mapInArrow(derive, schema), "surrogates")
    for _ in range(ATTEMPTS):
        owners = state.groupBy("kind", "normal").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        owners = owners.join(real, "normal", "left")
        checked = state.join(owners, ["kind", "normal"]).withColumn(
            "clash", F.col("taken").isNotNull() | (F.col("owner.value") != F.col("value")))
        checked = materialize(checked.select("kind", "value", "attempt", "replacement", "normal", "clash"), "surrogates")
        if checked.filter("clash").isEmpty():
            return checked.select("kind", "value", "replacement")
        again = checked.filter("clash").select("kind", "value", (F.col("attempt") + 1).alias("attempt")).mapInArrow(derive, schema)
        state = materialize(checked.filter("NOT clash").drop("clash").union(again), "surrogates")
    raise RuntimeError(f"some entities have no surrogate of their own after {ATTEMPTS} attempts")


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """All rows and columns of ``docs``, texts with surrogates for entities, then ``n_replaced``.

    ``key`` is secret: with it, surrogates can be derived from guessed entities.  ``doc_id`` must
    identify a document.  Rows with a NULL id or text stay as they are.
    """
    docs = docs.drop("n_replaced")
    found = materialize(find_entities(docs), "entities")
    chosen = assign_surrogates(found.select("kind", "value").distinct(), key)
    changes = found.distinct().join(chosen, ["kind", "value"]).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end", "kind", "mention", "replacement", "whole"))).alias("changes"))
    schema, names = docs.withColumn("n_replaced", F.lit(0).cast("long")).schema, [*docs.columns, "n_replaced"]
    at = names.index("text")

    def run(batches):
        for batch in batches:
            texts, counts = [], []
            columns = batch.column(0).flatten()
            for text, edits in zip(columns[at].to_pylist(), batch.column(1).to_pylist()):
                parts, last = [], 0
                for e in edits or []:
                    parts += [text[last:e["begin"]], _written(e["kind"], e["mention"], e["replacement"])]
                    last = e["end"]
                texts.append("".join([*parts, text[last:]]) if parts else text)
                counts.append(len({e["whole"] for e in edits or []}))
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names)

    rows = docs.select(F.struct("*").alias("row"))  # whatever the columns are called
    joined = rows.join(changes, F.col("row.doc_id") == F.col("doc_id"), "left").select("row", "changes")
    return joined.mapInArrow(run, schema)
