"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm import blocks

#: Kinds in the order in which spans are listed; the first four need no context.
PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "iban", "ssn", "secret")
#: Score with which a confirmed span of each kind starts.
BASE_SCORE = {"email": 0.9, "ip": 0.8, "card": 0.9, "phone": 0.8, "iban": 0.9, "ssn": 0.4, "secret": 0.5}
#: Words that raise the score of a span when they stand close by.
CONTEXT = {
    "email": ("mail", "email", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "credit", "visa", "payment"),
    "phone": ("phone", "tel", "call", "mobile"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "secret": ("key", "token", "secret", "password", "passwd", "api"),
}
_NEAR = {kind: frozenset(near) for kind, near in CONTEXT.items()}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
LEAST_SCORE = 0.6

_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = _LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_FROM_HERE = re.compile(_EMAIL)
_FROM_START = re.compile(rf"(?<!{_LOCAL})" + _EMAIL)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])")
#: Countries by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN_REST = {c: re.compile(rf"(?:\x20?[A-Z0-9]){{{n - 4}}}(?![0-9])") for n, of in _IBAN_COUNTRIES.items() for c in of.split()}
#: For other countries, the number is all that may belong to it.
_ANY_REST = re.compile(r"(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}(?![A-Za-z0-9+/_-])")


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the digits pass the check of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number, without spaces, leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches. Each run of letters is tried at its start only, or where the last match ended."""
    if "@" not in text:
        return
    at = 0
    while found := _FROM_HERE.match(text, at) or _FROM_START.search(text, at):
        yield found.span()
        at = found.end()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Confirmed account numbers, each as long as its country prescribes, whatever follows."""
    end = 0
    for head in _IBAN.finditer(text):
        rest = _IBAN_REST.get(head[0][:2], _ANY_REST).match(text, head.end()) if head.start() >= end else None
        if rest and mod97((head[0] + rest[0]).replace(" ", "")):
            end = rest.end()
            yield head.start(), end


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()
    for m in _SECRET.finditer(text):
        yield "secret", *m.span()


def find(text: str | None) -> list[Span]:
    """Spans in code points by kind, then start. NULL and empty texts have none.

    Emails, addresses, cards and phones stay whatever stands around them; the
    other kinds need a score of LEAST_SCORE, which words close by can give.
    """
    spans = []
    for kind, start, end in _proposed(text or ""):
        around = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}".lower()
        near = not _NEAR[kind].isdisjoint(re.findall(r"[a-z]+", around))
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_GAIN * near)
        if kind in PLAIN_KINDS or score >= LEAST_SCORE:
            spans.append(Span(kind, start, end, round(score, 3)))
    return spans


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, named after the first."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at : s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def scan(docs: DataFrame, text: str = "text", spans: str = "pii", keep: list[str] | None = None, redacted: bool = False) -> DataFrame:
    """Add each row's spans; with `redacted`, its text comes back without them.

    keep: columns of `docs` to return (default: all). A NULL text has no spans
    and stays NULL. A column already named `spans` is replaced. Texts are read
    whole.
    """
    keep = [c for c in keep or docs.columns if c != spans]
    schema = blocks.schema_with(docs.select(*keep), f"`{spans}` array<struct<kind:string,start:int,end:int,score:double>>")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            values = table.column(text).to_pylist()
            found = [find(t) for t in values]
            new = {spans: pa.array([[vars(s) for s in each] for each in found], kind)}
            if redacted:
                new[text] = pa.array([redact(t, each) if each else t for t, each in zip(values, found, strict=True)], pa.string())
            yield from blocks.replaced(table, **new).select(names).to_batches()

    names = schema.names
    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
