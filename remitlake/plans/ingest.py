"""Ingest: raw log records -> landing table, with a quarantine of bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators.envelopes import dedup_messages, landable, parse_envelopes, validate_envelopes
from remitlake.session import tabled
from remitlake.sources.landing import append_landing
from remitlake.sources.sinks import write_quarantine

QUARANTINE_KEY = ["partition", "offset"]


def ingest_records(
    spark: SparkSession,
    records: DataFrame,
    landing_root: str,
    quarantine_root: str,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Parse, validate, deduplicate and append new envelopes; return the appended rows.

    Records failing validation go to the quarantine with their reasons;
    unkeyed records are dropped.  Ids already landed are skipped, so a replay
    of the same records appends nothing.  ``landed`` is an adopted, read-only
    landing history that counts as landed.

    Records are parsed once, into a table that all steps read, and dealt out
    before, as a file may be too few pieces for all tasks.
    """
    parsed = tabled(parse_envelopes(records.repartition(*QUARANTINE_KEY)))
    write_quarantine(validate_envelopes(parsed), quarantine_root, QUARANTINE_KEY)
    return append_landing(spark, landing_root, dedup_messages(landable(parsed)), base=landed)
