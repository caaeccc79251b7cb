"""Personal data in texts, plain or disguised, as spans of the original characters.

Plain e-mail addresses, IP addresses, card and phone numbers are found by pattern. Then a
transducer rewrites what people use to hide them: characters that only look like ASCII ones
(full-width, mathematical, Cyrillic or Greek), digits spelled as words, and "at" and "dot"
in place of the signs. The same patterns run over the rewritten text, and every span that
takes in a rewritten piece is mapped back to the characters that it came from.

Defined results: a null text counts as empty; plain spans never change, and a disguised
one may take in plain ones of its kind but not cut them; repeated rows and rows without an id each
get their own result; columns of any name pass through unchanged, as they travel in ``row``;
an empty table gives an empty one.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from soundreel.llm.words import text_parts

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Matches every number, so that a long one is read once; those without three more parts are passed over.
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters of other alphabets that look like ASCII ones; compatibility forms come from Unicode's own rules.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "м": "m", "о": "o", "р": "p", "ԛ": "q",
    "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J",
    "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "У": "Y", "Х": "X", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N",
    "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X", "Ζ": "Z",
}
#: Last parts of domains, without those that are English words.
DOMAIN_ENDS = "com org net edu gov info biz io eu uk de fr ch nl ca au jp br ru".split()
#: Soft hyphen, zero-width space, joiners and byte order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}


def _ascii_forms() -> dict[str, str]:
    """Every character whose compatibility form or digit value is one ASCII character of an identifier."""
    forms = {}
    for code in range(0x80, 0x20000):
        char = chr(code)
        plain = str(unicodedata.decimal(char, "")) or unicodedata.normalize("NFKC", char)
        if len(plain) == 1 and (plain.isascii() and plain.isalnum() or plain in "@.+-_()"):
            forms[char] = plain
    return forms | dict.fromkeys(INVISIBLE, "") | LOOKALIKES


_FORMS = _ascii_forms()
_WORD = f"(?i:{'|'.join(DIGIT_WORDS)})"
_SIGN = r"(?i:[\[({<][ ]{0,2}(?:%s)[ ]{0,2}[\])}>])"
_DOT = rf"(?:[ ]{{0,2}}{_SIGN % 'dot'}[ ]{{0,2}}|[ ]{{1,2}}(?i:dot)[ ]{{1,2}})"
#: Words between spaces are signs only before the rest of an address, which ends like a domain.
_ADDRESS = rf"(?:[A-Za-z0-9-]{{1,63}}{_DOT}){{%s,4}}(?i:{'|'.join(DOMAIN_ENDS)})\b"
#: What the patterns of disguises start from. Most texts have none, and this is told without backtracking.
_HINT = rf"[{''.join(_FORMS)}]|(?i:[ \[({{<]dot[ \])}}>]|[\[({{<] *(?:at|@) *[\])}}>]|(?:{'|'.join(DIGIT_WORDS)})[ -](?:{'|'.join(DIGIT_WORDS)})[ -])"
#: Each alternative is anchored to a rare character or word and spans a bounded number of spaces.
_DISGUISE = re.compile(
    rf"(?P<form>(?=[^\x00-\x7f])[{''.join(_FORMS)}])"
    rf"|(?P<at>[ ]{{0,2}}{_SIGN % 'at|@'}[ ]{{0,2}}|[ ]{{1,2}}(?i:at)[ ]{{1,2}}(?={_ADDRESS % 1}))"
    rf"|(?P<dot>[ ]{{0,2}}{_SIGN % 'dot'}[ ]{{0,2}}|[ ]{{1,2}}(?i:dot)[ ]{{1,2}}(?=[0-9]|{_ADDRESS % 0}))"
    rf"|(?P<plus>\b(?i:plus)[ -](?={_WORD}[ -]|[0-9]))"
    rf"|(?P<digits>\b{_WORD}(?:[ -]{_WORD}){{2,}}\b)"
)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """``(start, end)`` of each plain identifier by kind, leftmost first and without overlap."""
    emails, end = [], 0
    for domain in _DOMAIN.finditer(text):
        # The name before the sign is read backwards, so that a long word is not tried from each of its letters.
        start = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            emails.append((start, end))
    digits = lambda m: [c for c in m.group() if c.isdigit()]
    return {
        "email": emails,
        "ip": [m.span() for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and _luhn("".join(d))],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15],
    }


def _rewritten(match: re.Match) -> str:
    kind = match.lastgroup
    if kind == "digits":
        return "".join(DIGIT_WORDS[w] for w in re.split("[ -]", match.group().lower()))
    return _FORMS[match.group()] if kind == "form" else {"at": "@", "dot": ".", "plus": "+"}[kind]


def disguised_spans(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Spans of ``text`` that are identifiers only once disguises are rewritten.

    Those that cut into one of the ``plain`` spans of their kind, and don't take it in whole, are left out.
    """
    parts, pieces, done, length = [], [], 0, 0
    for m in _DISGUISE.finditer(text):
        kept, new = text[done : m.start()], _rewritten(m)
        length += len(kept)
        # Where the piece lies in the rewritten text, and where in the original.
        pieces.append((length, length + len(new), m.start(), m.end()))
        parts += kept, new
        length, done = length + len(new), m.end()
    if not pieces:
        return {}
    rewritten, starts = "".join([*parts, text[done:]]), [p[0] for p in pieces]

    def source(at: int) -> tuple[int, int]:
        """The original characters that one character of the rewritten text came from."""
        i = bisect_right(starts, at) - 1
        if i < 0:
            return at, at + 1
        _, new_end, old_start, old_end = pieces[i]
        return (old_start, old_end) if at < new_end else (old_end + at - new_end, old_end + at - new_end + 1)

    found = {}
    for kind, spans in plain_spans(rewritten).items():
        taken = plain[kind]
        for first, end in spans:
            span = source(first)[0], source(end - 1)[1]
            meets = taken[bisect_left(taken, span[0], key=itemgetter(1)) : bisect_left(taken, span[1], key=itemgetter(0))]
            whole = all(span[0] <= a and b <= span[1] for a, b in meets if b > span[0])
            if whole and text[slice(*span)] != rewritten[first:end]:
                found.setdefault(kind, []).append(span)
    return found


def may_hide(texts: pa.Array) -> pa.Array:
    """Whether each text holds anything that a disguise starts from."""
    return pc.match_substring_regex(texts, _HINT)


def text_spans(text: str, disguises: bool = True) -> list[dict]:
    """All spans of a text, by kind and then start; without a look at ``disguises`` only the plain ones."""
    plain = plain_spans(text)
    hidden = disguised_spans(text, plain) if disguises else {}
    return [
        {"kind": kind, "start": start, "end": end, "disguised": disguised}
        for kind in KINDS
        for start, end, disguised in sorted([(*s, False) for s in plain[kind]] + [(*s, True) for s in hidden.get(kind, [])])
    ]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row, spans``: each row of ``docs`` and its identifiers (kind, start, end in code points, disguised or not)."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text_at = docs.columns.index(text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in (part for whole in batches for part in text_parts(whole, whole["row"].field(text_at))):
            spans = [text_spans(t or "", h) for t, h in zip(texts.to_pylist(), may_hide(texts).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(spans, kind)], ["row", "spans"])

    spans = StructType.fromDDL(f"spans {SPANS}")
    return rows.mapInArrow(find, StructType([StructField("row", rows.schema["row"].dataType), *spans.fields]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and a digest of each document's plain identifiers, and the list of all its spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("row.doc_id", "spans", F.filter("spans", lambda s: ~s["disguised"]).alias("plain"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS], F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
