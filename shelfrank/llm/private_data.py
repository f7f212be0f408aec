"""Personal data in texts, by anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, schemes, identifier cues
and the digit pairs that numbers are made of. At each anchor a parser of its
kind expands to both sides and checks what it has found.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import read_documents

DIGITS = "0123456789"
# Kinds in the order in which spans with the same start are listed.
BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "address", "account")

# Words before an account name or number and before a secret, and the prefix of an access key.
_forms = lambda *words: tuple(dict.fromkeys(form for x in words for form in (x, x.capitalize(), x.upper())))
IDENTIFIER_CUES = _forms("account", "iban", "passport", "ssn")
SECRET_CUES = _forms("password", "token", "api_key", "apikey", "secret")
KEY_PREFIX = "AKIA"

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
REST_OF_ADDRESS = re.compile(r"://(?=[^\s/]*\.)[^\s<>\"']+")
LINK = r"(?:\s*(?i:number|no\.?|id|is))?"
IDENTIFIER = re.compile(LINK + r"\s*[=:#]?\s*[\"']?([A-Za-z0-9](?:[A-Za-z0-9_-]| (?=[0-9])){5,})")
# Base64 and web tokens too; a full stop at the end isn't part of them. Only digits may have spaces between them.
SECRET = re.compile(LINK + r"\s*(?:[=:#]\s*[\"']?|[\"']|(?=[A-Za-z0-9]))((?:[0-9]+ (?=[0-9]))*[A-Za-z0-9_+/=.~-]*[A-Za-z0-9_+/=~-])")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for k, x in enumerate(reversed(digits)):
        value = int(x) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _back(text: str, at: int, stop: int, allowed: re.Pattern | None = None) -> int:
    """Start of the run of allowed characters (digits by default) before ``at``."""
    while at > stop and (allowed.match(text[at - 1]) if allowed else text[at - 1] in DIGITS):
        at -= 1
    return at


def _card_start(text: str, at: int, stop: int) -> int:
    """Start of the run of digits with single spaces or hyphens between them."""
    while at > stop:
        if text[at - 1] in DIGITS:
            at -= 1
        elif text[at - 1] in " -" and at - 1 > stop and text[at - 2] in DIGITS:
            at -= 2
        else:
            break
    return at


def _email(text: str, at: int, stop: int) -> tuple[int, int, bool] | None:
    start, domain = _back(text, at, stop, LOCAL), DOMAIN.match(text, at + 1)
    return (start, domain.end(), True) if domain and start < at else None


def _ip(text: str, at: int, stop: int) -> tuple[int, int, bool] | None:
    found = IP.match(text, _back(text, at, stop))
    return found and (*found.span(), all(len(x) < 4 and int(x or 0) < 256 for x in (y.lstrip("0") for y in found.group().split("."))))


def _card(text: str, at: int, stop: int) -> tuple[int, int, bool] | None:
    found = CARD.match(text, _card_start(text, at, stop))
    if not found:
        return None
    digits = re.sub("[ -]", "", found.group())
    return *found.span(), 14 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str, at: int, stop: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return found and (*found.span(), 10 <= sum(x in DIGITS for x in found.group()) <= 15)


def _address(text: str, at: int, stop: int) -> tuple[int, int, bool] | None:
    start = at
    while start > stop and text[start - 1].isascii() and text[start - 1].isalpha():
        start -= 1
    found = REST_OF_ADDRESS.match(text, at) if start < at else None
    return (start, at + len(found.group().rstrip(".,;:!?)")), True) if found else None


def _account(text: str, at: int, stop: int) -> tuple[int, int, bool] | None:
    if found := ACCESS_KEY.match(text, at):
        return *found.span(), True
    for cues, pattern in ((IDENTIFIER_CUES, IDENTIFIER), (SECRET_CUES, SECRET)):
        for cue in cues:
            if text.startswith(cue, at) and (found := pattern.match(text, at + len(cue))) and len(found.group(1)) >= 6:
                return *found.span(1), sum(x in DIGITS for x in found.group(1)) >= 4
    return None


PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "address": _address, "account": _account}


@functools.cache
def anchors() -> ahocorasick.Automaton:
    """Automaton whose matches are (length, kinds to try)."""
    kinds: dict[str, list[str]] = {"@": ["email"], "://": ["address"], KEY_PREFIX: ["account"]}
    kinds |= {cue: ["account"] for cue in (*IDENTIFIER_CUES, *SECRET_CUES)}
    kinds |= {f"+{x}": ["phone"] for x in DIGITS}
    kinds |= {f"{x}.{y}": ["ip"] for x, y in product(DIGITS, repeat=2)}
    kinds |= {f"{x}{between}{y}": ["card"] for x, y in product(DIGITS, repeat=2) for between in ("", " ", "-")}
    automaton = ahocorasick.Automaton()
    for anchor, tried in kinds.items():
        automaton.add_word(anchor, (len(anchor), tried[0]))
    automaton.make_automaton()
    return automaton


def find_private(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by start and kind.

    Matches of a kind don't overlap; one that fails its check still covers
    its characters.
    """
    spans, ends = [], dict.fromkeys(KINDS, 0)
    for last, (length, kind) in anchors().iter(text):
        at = last - length + 1
        # A number's anchor starts at a digit; its parser looks back from the next character.
        at += kind in ("ip", "card")
        if at - (kind in ("ip", "card")) < ends[kind] and at <= ends[kind]:
            continue
        if found := PARSERS[kind](text, at, ends[kind]):
            start, end, valid = found
            ends[kind] = end
            if valid:
                spans.append((kind, start, end))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def private_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every document: an array of (kind, start, end).

    Positions count code points, the end is exclusive. Kinds are email, ip,
    card and phone; web addresses (address); and identifiers and secrets that
    follow a cue (account). A null or empty text has no spans. Repeated rows
    come back as often as they occur; an empty table gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_private(text)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "spans": found})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every row of ``documents``."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return private_spans(read_documents(spark, folder)).select(
        "doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
