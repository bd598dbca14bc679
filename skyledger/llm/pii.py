"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a DataFrame expression, so it runs inside the JVM. A text is split
at the matches of a kind; the lengths of the pieces give the positions, in code
points. Long runs of matching characters are tried once, from their start, so
the time stays linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Spans need at least this score.
LEAST_SCORE = 0.5
CONTEXT_LETTERS = 40
_SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets_fit(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")


def luhn_holds(value: Column) -> Column:
    """Whether 12 to 19 digits, separators aside, pass the Luhn checksum."""
    digits = F.lpad(_digits(value), 20, "0")
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = sum((F.substring(doubled if i % 2 else digits, i, 1).cast("int") for i in range(1, 21)), F.lit(0))
    return F.length(_digits(value)).between(12, 19) & (total % 10 == 0)


def mod_97_holds(value: Column) -> Column:
    """Whether an international bank account number passes its mod-97 check."""
    code = F.upper(F.regexp_replace(value, " ", ""))
    turned = F.concat(F.substr(code, F.lit(5)), F.substring(code, 1, 4))
    letter = lambda i: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substr(turned, i, F.lit(1))) - 1
    rest = F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0),
                       lambda sum_, i: (sum_ * F.when(letter(i) > 9, 100).otherwise(10) + letter(i)) % 97)
    return F.length(code).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap pattern that texts with a match contain. A confirmed
    match scores ``score``, plus ``lift`` if a ``context`` word stands near it.
    """

    name: str
    pattern: str
    hint: str
    confirmed: Callable[[Column], Column]
    score: float = 0.9
    context: str = ""
    lift: float = 0.0


_ANY = lambda value: F.lit(True)
#: Where an unanchored run may begin: at the end of the last match, or after a character that isn't part of the run.
_RUN = r"(?:\G|(?<![{0}]))[{0}]++"
#: Countries by the length of their international bank account numbers.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "AE|BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in _IBAN_COUNTRIES.items())
KINDS = (
    Kind("email", _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", _ANY),
    Kind("ip", _RUN.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _octets_fit),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", luhn_holds),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})\b", "[A-Z]{2}[0-9]{2}", mod_97_holds),
    Kind("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "[0-9]-[0-9]{2}-[0-9]", _ANY, 0.4,
         r"\b(?:ssn|social security|tax id|national id|passport)\b", 0.4),
    Kind("secret", r"\b[A-Fa-f0-9]{32,64}\b", "[A-Fa-f0-9]{32}", _ANY, 0.3, r"\b(?:token|secret|password|api[ _]?key)\b", 0.5),
)


def _pieces(text: Column, kind: Kind) -> tuple[Column, Column]:
    """Matches of a kind with the text before and after each, and the text after the last one."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(gaps) - 1),
                       lambda value, before: F.struct(value.alias("value"), before.alias("before")))
    return F.zip_with(pairs, F.slice(gaps, 2, F.size(gaps)), lambda pair, after: F.struct(
        pair.value.alias("value"), pair.before.alias("before"), after.alias("after"))), F.element_at(gaps, 1)


def _score(piece: Column, kind: Kind) -> Column:
    """Score of a match; 0 if its checksum or limits fail."""
    score = F.lit(kind.score)
    if kind.context:
        near = F.concat(F.right(piece.before, F.lit(CONTEXT_LETTERS)), F.lit(" "), F.left(piece.after, F.lit(CONTEXT_LETTERS)))
        score = score + F.when(F.lower(near).rlike(kind.context), kind.lift).otherwise(0.0)
    return F.when(kind.confirmed(piece.value), score).otherwise(0.0)


def _found(text: Column, rank: int, kind: Kind) -> Column:
    def step(state: Column, piece: Column) -> Column:
        start = state.at + F.length(piece.before)
        end = start + F.length(piece.value)
        score = _score(piece, kind)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
                        score.alias("score"))
        kept = F.when(score >= LEAST_SCORE, F.concat(state.spans, F.array(span))).otherwise(state.spans)
        return F.struct(end.alias("at"), kept.cast(f"array<{_SPAN}>").alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    first = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.when(text.rlike(kind.hint), F.aggregate(_pieces(text, kind)[0], first, step, lambda s: s.spans)).otherwise(none)


def personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All spans of a text, by start and kind: an array of (start, rank, end, kind, score).

    ``start`` and ``end`` (exclusive) count code points from 0; ``rank`` is the
    kind's place in ``kinds``. Spans of one kind do not overlap, spans of
    different kinds may. NULL and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_found(text, rank, kind) for rank, kind in enumerate(kinds))))


def masked(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """The text with each span replaced by its kind's name in brackets; NULL stays NULL.

    Kinds are masked one after the other, each in what the earlier ones left.
    """
    for kind in kinds:
        pieces, first = _pieces(text, kind)
        rest = F.transform(pieces, lambda p: F.concat(
            F.when(_score(p, kind) >= LEAST_SCORE, F.lit(f"[{kind.name.upper()}]")).otherwise(p.value), p.after))
        text = F.when(text.rlike(kind.hint), F.concat(first, F.array_join(rest, ""))).otherwise(text)
    return text


def mask_personal_data(documents: DataFrame, text_column: str = "text", length_column: str | None = None) -> DataFrame:
    """Documents with their personal data masked; ``length_column``, if given, is set to the new length."""
    for kind in KINDS:
        documents = documents.withColumn(text_column, masked(F.col(text_column), (kind,)))
    if length_column:
        documents = documents.withColumn(length_column, F.length(text_column).cast(documents.schema[length_column].dataType))
    return documents
