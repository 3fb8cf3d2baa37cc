"""Personal data in texts, plain or disguised, with exact source offsets.

Plain identifiers are found in the text itself.  For disguised ones the text
is rewritten by small transducers (look-alike letters, spelled digits, "at" and
"dot" in words), each of which remembers where every character came from.
Identifiers found in the rewritten text are mapped back to source offsets.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcube.llm.tables import in_small_batches, read_table

KINDS = ("email", "ip", "card", "phone")

# Look-alikes of ASCII characters: Cyrillic, Greek, and the full-width forms.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁοαρν", "abekmhopctyxijsdoapv")) | dict(zip(
    "АВЕКМНОРСТУХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEKMHOPCTYXIJSABEZHIKMNOPTYX")) | {chr(c + 0xFEE0): chr(c) for c in range(33, 127)}
DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_card = re.compile(r"[0-9](?:[ -]?[0-9])++")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> list[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found
    from each @ so that long runs of letters cost no repeated scans."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start, after = at, at + 1
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _domain.match(text, after)):
            free = after = domain.end()
            found.append(Span("email", start, free))
        at = text.find("@", after)
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind and start."""
    found = _emails(text)
    for m in _ip.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.group().split(".")):
            found.append(Span("ip", *m.span()))
    for m in _card.finditer(text):
        if m.end() - m.start() >= 13:
            digits = re.sub("[^0-9]", "", m.group())
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span("card", *m.span()))
    for m in _phone.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(Span("phone", *m.span()))
    return found


def _bracketed(word: str) -> str:
    return r"\s*[\[({<]\s*" + word + r"\s*[\])}>]\s*"


_digit = rf"\b(?:{'|'.join(DIGITS)})\b"
_dot = rf"(?:{_bracketed('dot')}|(?<=[A-Za-z0-9-])\s+dot\s+(?=[A-Za-z0-9-]))"
_disguise = re.compile("|".join([
    # a bare "at" needs a host with a disguised dot; after an article, as in "at the dot", the dot is a noun
    rf"(?P<at>{_bracketed('at')}|(?<=[A-Za-z0-9._%+-])\s+at\s+(?!(?:an?|the)\s)(?=[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+{_dot}[A-Za-z0-9-]))",
    f"(?P<dot>{_dot})",
    rf"(?P<plus>(?<![0-9] )\bplus[ -](?=[0-9]|{_digit}))",
    # spelled digits, and single ones in figures among them, are one number
    rf"(?P<digits>(?:(?<![\w.])(?<![0-9][ -])(?:[0-9][ -])++)?{_digit}(?:[ -](?:{_digit}|[0-9](?![\w.])))*+)"]), re.I)
_spelled = re.compile("[a-z]+|[0-9]", re.I)
_hint = re.compile(rf"[\[({{<]\s*(?:at|dot)\s*[\])}}>]|\sdot\s|\bplus[ -][0-9]|{_digit}[ ().-]+(?:[0-9]|{_digit})|[0-9][ ().-]+{_digit}|[{''.join(LOOK_ALIKES)}]", re.I)
_to_ascii = str.maketrans(LOOK_ALIKES)


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where each of its characters starts and
    ends in the source."""
    text = text.translate(_to_ascii)  # one character for one
    pieces: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    at = 0

    def rewrite(start: int, end: int, sign: str) -> None:
        """Copy up to ``start`` and put one character for text[start:end]."""
        nonlocal at
        pieces.extend((text[at:start], sign))
        starts.extend(range(at, start + 1))
        ends.extend((*range(at + 1, start + 1), end))
        at = end

    for m in _disguise.finditer(text):
        if m["digits"]:
            for w in _spelled.finditer(text, *m.span()):
                at = max(at, w.start() if w.start() > m.start() else at)  # no gap between digits
                rewrite(*w.span(), DIGITS.get(w.group().lower(), w.group()))
        else:
            rewrite(*m.span(), "@" if m["at"] else "." if m["dot"] else "+")
    starts.extend(range(at, len(text)))
    ends.extend(range(at + 1, len(text) + 1))
    return "".join(pieces) + text[at:], starts, ends


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are taken off, at their source
    offsets.  One that holds a plain identifier and more is listed besides it;
    one within another is not."""
    if not _hint.search(text):
        return []
    rewritten, starts, ends = normalise(text)
    known, found = set(plain), []
    for kind, start, end in plain_spans(rewritten):
        span = Span(kind, starts[start], ends[end - 1])
        if span not in known and not any(p.start <= span.start and span.end <= p.end for p in plain + found):
            found.append(span)
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x.kind), x.start)))


@F.pandas_udf(T.StructType([T.StructField("plain", T.StringType()), T.StructField("spans", T.StringType())]))
def _find(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        plain = plain_spans(text or "")
        rows.append((_listed(plain), _listed(plain + disguised_spans(text or "", plain))))
    return pd.DataFrame(rows, columns=["plain", "spans"])


@F.pandas_udf(T.StringType())
def _mask(texts: pd.Series) -> pd.Series:
    def masked(text: str | None) -> str | None:
        if not text:
            return text
        plain = plain_spans(text)
        out, at = [], 0
        # of overlapping spans the one that starts first names the gap
        for kind, start, end in sorted(plain + disguised_spans(text, plain), key=lambda s: (s.start, -s.end)):
            if start >= at:
                out += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join(out) + text[at:]

    return pd.Series([masked(text) for text in texts], dtype=object)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id with ``plain`` and ``spans``: the plainly written identifiers, and
    all of them, as ``kind:start:end`` joined by commas, by kind and start.

    Offsets are code points of the whole text, the end exclusive.  Null and
    empty texts have none.
    """
    return in_small_batches(docs).select("doc_id", _find("text").alias("found")).select("doc_id", "found.*")


def mask_personal_data(text: Column) -> Column:
    """The text with every identifier replaced by its kind, such as ``<email>``."""
    return _mask(text)


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digest of the plain identifiers, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")
