"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Kinds with fixed rules are ``email``, ``ip``, ``card`` (Luhn) and ``phone``;
``iban`` spans are confirmed by their remainder modulo 97.  Each kind is matched
from left to right without overlaps; a proposal that fails its check is dropped.
Account numbers are also looked for within what a proposal took along in vain.
Spans count characters, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.textops import read_table

KINDS = ("email", "ip", "card", "phone", "iban")
BASE_KINDS = KINDS[:4]
BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
#: Words close before a span that make its kind likelier.
SUPPORTING_WORDS = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "mastercard", "credit", "payment"), "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto")}
#: Words close before a span that point to a version, an order or the like.
OPPOSING_WORDS = ("version", "release", "order", "isbn", "example")
CONTEXT_CHARS = 40

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
WORD = re.compile(r"[a-z]+")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Walk from one ``@`` to the next: a pattern that starts with the local part would rescan long words."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            yield "phone", *m.span()
    m = IBAN.search(text)
    while m:
        proposed, after = m[0], m.start() + 1  # a rejected proposal may hold the start of a number
        while len(proposed) >= 15:  # following words in capitals or the next number may have been taken along
            if mod97(proposed.replace(" ", "")):
                after = m.start() + len(proposed)
                yield "iban", m.start(), after
                break
            proposed = proposed.rpartition(" ")[0]
        m = IBAN.search(text, after)


def find_spans(text: str | None) -> list[dict]:
    """All confirmed spans by start, then kind; null and empty texts have none."""
    spans = []
    for kind, start, end in confirmed(text or ""):
        before = set(WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower()))
        score = (BASE_SCORES[kind] + 0.1 * any(w in before for w in SUPPORTING_WORDS[kind])
                 - 0.2 * any(w in before for w in OPPOSING_WORDS))
        spans.append({"kind": kind, "start": start, "end": end, "score": round(score, 2)})
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def redact_text(text: str | None, min_score: float = 0.0) -> str | None:
    """Replace spans by ``<KIND>``; of overlapping spans the first one names the joint stretch."""
    if not text:
        return text
    out, end = [], 0
    for s in find_spans(text):
        if s["score"] < min_score or s["end"] <= end:
            continue
        if s["start"] >= end:
            out += [text[end:s["start"]], f"<{s['kind'].upper()}>"]
        end = s["end"]
    return "".join([*out, text[end:]]) if out else text


def add_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with an array of spans (kind, start, end, score) in column ``into``, which is replaced if present."""
    return docs.withColumn(into, F.udf(find_spans, SPANS, useArrow=True)(text))


def redact(docs: DataFrame, text: str = "text", min_score: float = 0.0) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; rows without any stay as they are."""
    return docs.withColumn(text, F.udf(lambda t: redact_text(t, min_score), "string", useArrow=True)(text))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the list of personal data in every document."""
    found = add_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), into="found")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
