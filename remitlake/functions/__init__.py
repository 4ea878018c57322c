"""Column expressions shared by the operators (all built-in Spark functions)."""

from remitlake.functions.parsing import (
    canonical_json,
    canonical_uuid,
    iso_instant,
    json_object_text,
    rate_decimal,
    strict_int,
    strict_long,
    wall_clock,
)

__all__ = [
    "canonical_json",
    "canonical_uuid",
    "iso_instant",
    "json_object_text",
    "rate_decimal",
    "strict_int",
    "strict_long",
    "wall_clock",
]
