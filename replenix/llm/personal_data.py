"""Personal data in texts: patterns propose spans, checksums confirm them, and the words before them adjust a score.

E-mail addresses, IP addresses, card numbers (Luhn) and international phone numbers
count wherever their pattern and check fit. Three more kinds need evidence beyond
their digits: bank accounts (IBAN) their mod-97 check, local phone numbers and social
security numbers a word such as "call" or "SSN" shortly before them.

Every pattern reads a text in linear time, also where a text is one long word or number.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, functions as F

from replenix.llm.words import as_bytes

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "ssn")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"[0-9]+(?:((?:\.[0-9]+){3}))?")
DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*+")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
LOCAL_NUMBER = re.compile(r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
SECURITY_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Characters of an account number by country.
ACCOUNT_LENGTHS = {"AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27,
                   "GB": 22, "GI": 23, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
                   "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27}

WHOLE_ACCOUNTS = {country: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}(?![A-Za-z0-9])") for country, size in ACCOUNT_LENGTHS.items()}

# Score of a span by itself, and what words before it add or take away.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.4, "ssn": 0.4}
CONTEXT = {
    "email": ("mail", "contact"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit", "karte", "carte", "tarjeta"),
    "phone": ("call", "phone", "tel", "telephone", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security"),
}
CONTEXT["local_phone"] = CONTEXT["phone"]
AGAINST = ("version", "release", "isbn", "order", "invoice", "part", "model", "serial")
CONTEXT_CHARS, CONTEXT_WEIGHT, THRESHOLD = 40, 0.3, 0.6
WORD = re.compile(r"[^\W\d_]+")

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return NOT_DIGIT.sub("", text)


def luhn(number: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = "".join(str(2 * int(d)) for d in number[-2::-2])
    return sum(map(int, doubled + number[-1::-2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number passes the check of ISO 13616."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[Span]:
    """Addresses, each from the first character that may belong to its local part."""
    free = 0  # a local part begins here at the earliest
    for found in DOMAIN.finditer(text):
        at = found.start()
        before = text[free:at]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        free = found.end() if size else at + 1
        if size:
            yield "email", at - size, found.end()


def ip_addresses(text: str) -> Iterator[Span]:
    for found in FOUR_NUMBERS.finditer(text):
        if found[1] and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            yield "ip", *found.span()


def cards(text: str) -> Iterator[Span]:
    for found in DIGIT_GROUPS.finditer(text):
        if found.end() - found.start() >= 13 and 13 <= len(number := digits(found[0])) <= 19 and luhn(number):
            yield "card", *found.span()


def phones(text: str) -> Iterator[Span]:
    for found in PLUS_NUMBER.finditer(text):
        if 9 <= len(digits(found[0])) <= 15:
            yield "phone", *found.span()


def accounts(text: str) -> Iterator[Span]:
    free = 0
    for head in ACCOUNT.finditer(text):
        whole = WHOLE_ACCOUNTS.get(head[1]) if head.start() >= free else None
        found = whole and whole.match(text, head.start())
        if found and mod_97(found[0].replace(" ", "")):
            free = found.end()
            yield "iban", *found.span()


def score(text: str, kind: str, start: int) -> float:
    """A span's own score, moved by the words shortly before it."""
    near = {word.lower() for word in WORD.findall(text, max(0, start - CONTEXT_CHARS), start)}
    value = SCORES[kind] + CONTEXT_WEIGHT * (not near.isdisjoint(CONTEXT[kind])) - CONTEXT_WEIGHT * (not near.isdisjoint(AGAINST))
    return round(min(max(value, 0.0), 1.0), 2)


def gaps(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test of whether a range touches none of the spans."""
    ordered = sorted((start, end) for _, start, end in spans)
    starts, reach = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))
    return lambda start, end: not (i := bisect_left(starts, end)) or reach[i - 1] <= start


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All spans by kind, then start: kind, start, end (exclusive) in characters, and score.

    Local phone and social security numbers count from ``THRESHOLD`` on, and
    only where no other span lies. The other kinds have passed their check and stay at any score.
    """
    found = [*emails(text), *ip_addresses(text), *cards(text), *phones(text), *accounts(text)]
    scored = [(*span, score(text, *span[:2])) for span in found]
    free = gaps(found)
    for kind, pattern in (("local_phone", LOCAL_NUMBER), ("ssn", SECURITY_NUMBER)):
        for match in pattern.finditer(text):
            start, end = match.span()
            if free(start, end) and (value := score(text, kind, start)) >= THRESHOLD:
                scored.append((kind, start, end, value))
    return scored


def find_personal_data(text: Column) -> Column:
    """The spans of :func:`find_spans` for whole texts; null and empty texts have none."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, span)) for span in find_spans(t.decode("utf-8", "replace"))] for t in as_bytes(texts)], kind)

    names = ("kind", "start", "end", "score")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    return F.arrow_udf(run, SPANS).asNondeterministic()(text.cast("binary"))


def mask(text: Column, spans: Column) -> Column:
    """Texts with each span replaced by its kind in brackets. Where spans overlap, the first one's kind stands for all; null stays null."""
    def masked(text: str, spans: list[dict]) -> str:
        parts, done = [], 0
        for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= done:
                parts += [text[done:span["start"]], f"[{span['kind']}]"]
            done = max(done, span["end"])
        return "".join([*parts, text[done:]])

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([None if t is None else masked(t, s or []) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    return F.arrow_udf(run, "string")(text, spans)
