"""Column helpers where Spark's built-ins differ from the declared semantics.

All helpers return JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Sentinels for unbounded range ends, in microseconds since the epoch.
NEG_INF = -(2 ** 62)
POS_INF = 2 ** 62


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(total: Column, count: Column, scale: int, precision: int) -> Column:
    """sum / count rounded once, halves away from zero, as decimal(precision, scale).

    Decimal division keeps at least 20 fractional digits here, so the single
    rounding step sees the exact quotient for any realistic row count.
    ``avg`` is avoided because it rounds to 6 places first.
    """
    return F.round(total / count.cast("decimal(20,0)"), scale).cast(f"decimal({precision},{scale})")


def micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end (negative when end is earlier)."""
    return F.unix_seconds(col(end)) - F.unix_seconds(col(start))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_HOUR))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    return (micros(end) - micros(start)) / F.lit(60.0 * MICROS_PER_SECOND)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant; the session time zone is pinned to UTC."""
    return F.to_date(col(ts))


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def not_refunded(status: str | Column = "ticket_status", keep_null: bool = True) -> Column:
    """ticket_status is not exactly 'Refunded'; NULL counts as sold when keep_null."""
    c = col(status)
    cond = c != F.lit("Refunded")
    return F.coalesce(cond, F.lit(keep_null))


def differs(a: str | Column, b: str | Column) -> Column:
    """NULL-safe inequality: NULL versus a value differs, NULL versus NULL does not."""
    return ~col(a).eqNullSafe(col(b))


def hash_uniform(seed: int, *keys: str | Column) -> Column:
    """A uniform draw in [0, 1) that depends only on the seed and the row key.

    Unlike ``rand(seed)`` it does not change with the partition count, so a
    recomputed task after an executor loss draws the same values.
    """
    h = F.xxhash64(F.lit(seed), *[col(k) for k in keys])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(float(2 ** 53))


def uniform_decimal(seed: int, lo: float, hi: float, *keys: str | Column, scale: int = 2,
                    precision: int = 10) -> Column:
    """A draw in [lo, hi] rounded to ``scale`` places, as a decimal."""
    u = hash_uniform(seed, *keys)
    return F.round(F.lit(lo) + u * F.lit(hi - lo), scale).cast(f"decimal({precision},{scale})")


def flag_with_probability(seed: int, p: float, *keys: str | Column) -> Column:
    return hash_uniform(seed, *keys) < F.lit(p)


def zero_pad(n: str | Column, width: int) -> Column:
    """The number with zeros on the left to at least ``width`` digits, never cut."""
    s = col(n).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def pick(values: list, index: Column) -> Column:
    """Element ``index`` (counting from 0) of a literal list; out of range gives NULL."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.when((index >= 0) & (index < len(values)), F.element_at(arr, (index + 1).cast("int")))


def simple_lower(text: Column) -> Column:
    """Lower case letter by letter (Unicode simple mapping), where ``lower`` looks at neighbours or adds letters."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def json_languages(doc: str | Column) -> Column:
    """The string elements of the top-level ``languages`` array of a JSON object.

    Numbers, nested keys, non-array values and unparsable or NULL documents
    give an empty array; a document that is not an object gives an empty array.
    """
    v = F.try_parse_json(col(doc))
    # The parser stops after the first value, so text behind it shows only inside brackets.
    alone = F.try_parse_json(F.concat(F.lit("["), col(doc), F.lit("]")))
    whole = (F.size(F.try_variant_get(alone, "$", "array<variant>")) == 1) & F.try_parse_json(
        F.concat(F.lit('{"d":'), col(doc), F.lit("}"))).isNotNull()
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    elems = F.try_variant_get(v, "$.languages", "array<variant>")
    strings = F.filter(elems, lambda e: F.schema_of_variant(e) == F.lit("STRING"))
    names = F.transform(strings, lambda e: F.variant_get(e, "$", "string"))
    return F.when(is_object & whole & elems.isNotNull(), names).otherwise(F.array().cast("array<string>"))


def json_lists_language(doc: str | Column, language: str) -> Column:
    """JSON containment of {"languages": [language]} at the top level (false, never NULL)."""
    return F.array_contains(json_languages(doc), F.lit(language))


def json_object(**fields: Column) -> Column:
    """A JSON object text with one key per field; NULL fields stay as JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})


def range_bounds(lo: str | Column, hi: str | Column) -> tuple[Column, Column, Column]:
    """Half-open [lo, hi) as microsecond bounds, NULL ends unbounded.

    Returns (start, end, non_empty): a range whose end is not after its start
    is empty and overlaps nothing.
    """
    start = F.coalesce(micros(lo), F.lit(NEG_INF))
    end = F.coalesce(micros(hi), F.lit(POS_INF))
    return start, end, end > start


def ranges_overlap(lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    """Two half-open ranges share an instant (touching ranges do not)."""
    return (lo1 < hi2) & (lo2 < hi1) & (hi1 > lo1) & (hi2 > lo2)
