"""Personal data in text: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from pulpline.llm.batches import append_columns
from pulpline.llm.expressions import unused_name

SPANS = ArrayType(
    StructType(
        [StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())]
    )
)
#: Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "local_phone", "secret"]
#: Kinds that a pattern and its check alone confirm; context only raises their score.
BASE_KINDS = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])\(?0[0-9]{1,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9A-Za-z])")
SECRET = re.compile(r"(?<![0-9A-Za-z_])[0-9A-Za-z_]{24,}")

#: Score of a span by its kind before context, what a context word adds, and the least score kept.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "secret": 0.3}
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5
#: Code points before and after a span in which context words count.
CONTEXT_WINDOW = 40
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|login|adresse)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|credit|payment|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
    "secret": re.compile(r"\b(?:token|secret|password|passwd|api_?key|key)\b", re.I),
}
CONTEXT["local_phone"] = CONTEXT["phone"]


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether an account number's check digits leave 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    """Leftmost matches of local part, `@`, dotted domain. Looks back from each `@`: linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def _candidates(text: str):
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn_valid(d):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in IBAN.finditer(text):
        found = m[0]
        while len(found) >= 15 and not mod97_valid(found.replace(" ", "")):
            found = found.rpartition(" ")[0]  # upper-case words may follow the number
        if len(found) >= 15:
            yield "iban", m.start(), m.start() + len(found)
    for m in LOCAL_PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 11:
            yield "local_phone", *m.span()
    for m in SECRET.finditer(text):
        if _digits(m[0]) and not m[0].isdigit():
            yield "secret", *m.span()


def spans_of(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) of a text by start, then kind; positions are code points.

    Email, ip, card and phone spans always stay. The other kinds stay if their score, raised
    by a context word nearby, reaches LEAST_SCORE. NULL and empty texts have no spans.
    """
    found = []
    for kind, start, end in _candidates(text or ""):
        score = PRIOR[kind]
        near = text[max(0, start - CONTEXT_WINDOW) : start] + " " + text[end : end + CONTEXT_WINDOW]
        if CONTEXT[kind].search(near):
            score = min(1.0, score + CONTEXT_BONUS)
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            found.append((kind, start, end, round(score, 3)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, spans: list[tuple[str, int, int, float]]) -> str | None:
    """The text with each run of overlapping spans replaced by the name of its first kind, as in `[EMAIL]`."""
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "pii_spans", keep: list[str] | None = None) -> DataFrame:
    """Add the array of personal-data spans of each whole text.

    Every row is handled alone: repeated rows stay, NULL and empty texts get an empty array,
    an empty table stays empty. `keep` names the columns to carry (all by default).
    """
    fields = [StructField(spans_col, SPANS)]

    def compute(texts: list) -> dict[str, list]:
        return {spans_col: [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in spans_of(t)] for t in texts]}

    return append_columns(docs, text_col, fields, compute, keep)


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in the text replaced by its kind, as in `[EMAIL]`.

    NULL and empty texts stay as they are.
    """
    new = unused_name(docs, "redacted text")
    made = append_columns(docs, text_col, [StructField(new, StringType())], lambda texts: {new: [redact(t, spans_of(t)) for t in texts]})
    return made.select(*[F.col(f"`{new}`").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def spans_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of spans of each base kind, all spans as text and a hash of the base ones.

    `spans` lists `kind:start:end`, comma-joined. `base_sha256` hashes that text for the base kinds.
    """
    found = find_personal_data(docs, text_col, "pii_spans", keep=[id_col])
    base = F.filter("pii_spans", lambda s: s.kind.isin(BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("pii_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(id_col, *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("pii_spans")).alias("spans"))
