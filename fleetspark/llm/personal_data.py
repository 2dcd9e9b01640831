"""Personal data in text: patterns propose, checksums confirm, nearby words weigh.

E-mail addresses, IP addresses, payment cards and international phone numbers
are certain by their form and always reported.  Account numbers must pass
their checksum.  National phone and identity numbers look like any other
number, so they count only near a word that announces them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.batches import text_slices
from fleetspark.llm.spans import SPANS, Span, as_arrow
from fleetspark.session import ship_package

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "national_id")

_DIGIT = re.compile("[0-9]")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: what fails there fails further on.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# The shortest account number, Norway's, has 15 characters.
MIN_IBAN = 15
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![\w-])")
_NATIONAL_ID = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")

# Characters around a span that are searched for an announcing word.
CONTEXT = 40
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5
# Words that announce a kind, in English, German, French and Spanish.
CONTEXT_WORDS = {
    "ip": "ip address host server adresse serveur servidor",
    "card": "card credit visa mastercard amex karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile fax telefon anruf handy téléphone appel teléfono llamar móvil",
    "iban": "iban account bank konto compte cuenta",
    "local_phone": "phone tel call mobile fax telefon anruf handy téléphone appel teléfono llamar móvil",
    "national_id": "ssn social security identity passport ausweis sécurité identité identidad",
}
_CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(words.split())})\b", re.IGNORECASE)
            for kind, words in CONTEXT_WORDS.items()}
# How sure the form and the checksum alone make a kind.
CERTAINTY = {"email": 0.95, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.2, "national_id": 0.3}


def luhn(digits: str) -> bool:
    """Whether the digits of a payment card number pass the Luhn check."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: what stands before an @, and the domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers from left to right, each up to the last word end at which the checksum holds.

    A word in capitals after a number, or a code before it, looks like a part of it.
    """
    m = _IBAN.search(text)
    while m:
        words = [m.start() + i for i, c in enumerate(m[0]) if c == " "]
        end = next((e for e in (m.end(), *reversed(words))
                    if len(account := text[m.start():e].replace(" ", "")) >= MIN_IBAN and mod97(account)), None)
        if end:
            yield m.start(), end
        m = _IBAN.search(text, end or m.start() + 1)


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for kind, pattern in (("local_phone", _LOCAL_PHONE), ("national_id", _NATIONAL_ID)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def find_spans(text: str) -> list[Span]:
    """The personal data of one text, by kind and then by place.

    A span beyond the four base kinds needs a score of 0.5 and must not touch
    a span found before it.
    """
    spans: list[Span] = []
    for kind, start, end in _candidates(text):
        score = CERTAINTY[kind]
        if kind in _CONTEXT and _CONTEXT[kind].search(text[max(0, start - CONTEXT):start] + " | "
                                                      + text[end:end + CONTEXT]):
            score = min(1.0, score + CONTEXT_BONUS)
        if kind in BASE_KINDS or (score >= MIN_SCORE and not any(s < end and start < e for _, s, e, _ in spans)):
            spans.append((kind, start, end, score))
    return spans


def find_personal_data(df: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add the personal data found in a text: kind, start, end and score of each span.

    NULL and empty texts have none.  Every row is kept; a column already named
    ``out`` is replaced.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf(SPANS)
    def spans_of(texts: pa.Array) -> pa.Array:
        return as_arrow([find_spans(t) for part in text_slices(texts) for t in part.to_pylist()])

    return df.withColumn(out, spans_of(F.col(text)))


def masked(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind; overlapping spans are masked as one."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"<{span['kind'].upper()}>"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in a text by the name of its kind, as in ``<EMAIL>``.

    Texts without any, NULL included, stay as they are.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end")
        found = [masked(t, [dict(zip(names, s)) for s in find_spans(t)])
                 for part in text_slices(texts) for t in part.to_pylist()]
        return pc.if_else(pc.is_null(texts), None, pa.array(found, pa.string()))

    return df.withColumn(text, clean(F.col(text)))
