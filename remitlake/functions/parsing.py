"""Strict text-to-value conversions used when typing messages and file lines.

Spark's casts are lenient (they trim spaces, accept a bare date as a
timestamp, round decimals into integers).  Every helper here first checks
the exact accepted format with a regular expression, then casts with
``try_cast`` so overflow becomes null instead of an error.  All of them are
JVM-side expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of the text inputs; \z is the very end ($ also matches before a last newline).
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
UUID_DASHED = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
UUID_BARE = r"^[0-9a-f]{32}\z"
# Envelope send time: date, 'T' or space, time, up to six fraction digits,
# optional 'Z' or +hh:mm / -hh:mm offset.
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Payload wall-clock time: the zone suffix, if any, is ignored.
WALL_CLOCK_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"


def _try_cast(c: Column, sql_type: str) -> Column:
    return c.try_cast(sql_type)


def strict_long(c: Column) -> Column:
    """Optional minus and digits only, fitting a 64-bit integer; else null."""
    return F.when(c.rlike(INTEGER_TEXT), _try_cast(c, "bigint"))


def strict_int(c: Column) -> Column:
    """Optional minus and digits only, fitting a 32-bit integer; else null."""
    return F.when(c.rlike(INTEGER_TEXT), _try_cast(c, "int"))


def canonical_uuid(c: Column) -> Column:
    """32 hex digits, bare or dashed 8-4-4-4-12, any case -> lower-case dashed."""
    s = F.lower(c)
    return F.when(s.rlike(UUID_DASHED), s).when(
        s.rlike(UUID_BARE),
        F.regexp_replace(s, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
    )


def iso_instant(c: Column) -> Column:
    """ISO-8601 date-time as an instant; no zone means UTC; else null.

    A missing zone is made explicit before the cast so the result does not
    depend on the session time zone.
    """
    with_zone = F.when(c.rlike(ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(INSTANT_TEXT), _try_cast(with_zone, "timestamp"))


def wall_clock(c: Column) -> Column:
    """'yyyy-MM-dd[ T]HH:mm:ss[.fff][zone]' -> TIMESTAMP_NTZ, zone ignored."""
    local = F.concat(
        F.regexp_extract(c, WALL_CLOCK_TEXT, 1),
        F.lit(" "),
        F.regexp_extract(c, WALL_CLOCK_TEXT, 2),
    )
    return F.when(c.rlike(WALL_CLOCK_TEXT), _try_cast(local, "timestamp_ntz"))


def rate_decimal(c: Column) -> Column:
    """A numeric text rounded half up to 8 decimals; null unless it fits DECIMAL(18,8)."""
    wide = _try_cast(c, "decimal(38,18)")
    return F.when(c.rlike(NUMBER_TEXT), _try_cast(F.round(wide, 8), "decimal(18,8)"))


def json_candidate(c: Column) -> Column:
    """The text that should hold a JSON object: the value itself, or the string it holds.

    A JSON string is unwrapped by parsing it as the value of a one-field
    object; anything malformed becomes null.
    """
    text = F.trim(c)
    unwrapped = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string").getField("v")
    return F.when(text.startswith('"'), F.trim(unwrapped)).otherwise(text)


def strict_json(text: Column) -> Column:
    """A text that is one JSON object, and nothing after it, as a variant; else null.

    The parser stops after the first value, so the text is parsed as the only
    element of an array: anything that follows the object breaks the array.
    Only a text that closes the array itself could hide more behind it; one
    that may is also parsed as a field with another after it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":0}')))
    alone = (
        F.rtrim(text).endswith("}")
        & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
        & F.when(text.rlike(r"\}\s*\]"), F.try_variant_get(followed, "$.end", "int").isNotNull()).otherwise(True)
    )
    found = F.try_variant_get(wrapped, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(found).startswith("OBJECT"), found)


def is_json_string(document: Column, field: str) -> Column:
    """Whether a field of a parsed JSON object is a string (not a number, boolean or object)."""
    return F.schema_of_variant(F.try_variant_get(document, f"$.{field}", "variant")) == "STRING"


def json_object_text(c: Column) -> Column:
    """JSON text of an object, also when it arrives as a JSON string holding one.

    Returns null for anything that is not an object (malformed text, arrays,
    numbers, or a string that does not hold an object).  For per-row use on
    large inputs prefer ``with_json_object``, which parses each value once.
    """
    candidate = json_candidate(c)
    return F.when(F.json_object_keys(candidate).isNotNull(), candidate)


def with_json_object(df, source: str, target: str):
    """Add ``target``: the object text of column ``source`` (see ``json_object_text``).

    The candidate text is materialised in its own column first so the
    optimizer does not repeat the unwrapping inside the validity test.
    """
    cand = f"{target}__candidate"
    return (
        df.withColumn(cand, json_candidate(F.col(source)))
        .withColumn(target, F.when(F.json_object_keys(F.col(cand)).isNotNull(), F.col(cand)))
        .drop(cand)
    )


def one_row(struct: Column) -> Column:
    """Expand a struct into columns through a generator.

    Filters on the produced columns cannot be pushed below a generator, so
    a parse computed in the struct runs once per row instead of being
    copied into every pushed-down predicate.
    """
    return F.inline(F.array(struct))


def canonical_json(c: Column) -> Column:
    """Key-sorted, whitespace-free JSON text, so equal documents compare equal."""
    return F.to_json(F.try_parse_json(c))
