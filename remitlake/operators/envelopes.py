"""Raw log records -> message envelopes: parse, validate, deduplicate.

A log record's ``value`` is UTF-8 JSON ``{object_id, object_type, sent_dttm,
payload}``.  Records are parsed once with ``from_json`` into an all-string
struct; the send time is then typed with a strict ISO-8601 check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.parsing import canonical_json, is_json_string, iso_instant, one_row, strict_json

ENVELOPE_TEXT_SCHEMA = "object_id string, object_type string, sent_dttm string, payload string"
ENVELOPE_COLUMNS = ["object_id", "object_type", "sent_dttm", "payload"]


def with_envelope(records: DataFrame) -> DataFrame:
    """Add the four envelope fields (all null when the record is unreadable).

    The record is parsed once: the generator expands the parsed struct, so a
    later filter on its fields does not copy the parse into the scan's
    predicate, and no field re-parses the text.
    """
    text = F.when(F.col("_document").isNotNull(), F.col("value").cast("string"))
    parsed = records.withColumn("_document", strict_json(F.col("value").cast("string"))).select(
        *records.columns, "_document", one_row(F.from_json(text, ENVELOPE_TEXT_SCHEMA))
    )

    def string(name: str) -> Column:
        return F.when(is_json_string(F.col("_document"), name), F.col(name))

    return parsed.select(
        *records.columns,
        string("object_id").alias("object_id"),
        string("object_type").alias("object_type"),
        iso_instant(string("sent_dttm")).alias("sent_dttm"),
        "payload",
    )


def parse_envelopes(records: DataFrame) -> DataFrame:
    """One row per keyed record: partition, offset and the four envelope fields.

    Records whose value is null, empty, not JSON, not an object, or that carry
    no ``object_id`` give no row.  ``payload`` is the object's JSON text, or
    the string itself when the producer sent it as a JSON string.
    """
    return (
        records.select("partition", "offset", "value")
        .transform(with_envelope)
        .where(F.col("object_id").isNotNull())
        .select("partition", "offset", *ENVELOPE_COLUMNS)
    )


def envelope_reasons() -> Column:
    """Sorted reasons a parsed envelope cannot be landed (empty when none)."""
    return F.array_sort(
        F.array_compact(
            F.array(
                F.when(F.col("object_type").isNull(), F.lit("missing_object_type")),
                F.when(F.col("sent_dttm").isNull(), F.lit("bad_sent_dttm")),
                F.when(F.col("payload").isNull(), F.lit("missing_payload")),
            )
        )
    )


def with_envelope_reasons(envelopes: DataFrame) -> DataFrame:
    return envelopes.withColumn("reasons", envelope_reasons())


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Keyed records that cannot be landed, with every reason."""
    return (
        envelopes.transform(with_envelope_reasons)
        .where(F.size("reasons") > 0)
        .select("partition", "offset", "object_id", "reasons")
    )


def landable(envelopes: DataFrame) -> DataFrame:
    """Envelopes with all four fields present."""
    return envelopes.where(
        F.col("object_type").isNotNull()
        & F.col("sent_dttm").isNotNull()
        & F.col("payload").isNotNull()
    )


def dedup_messages(envelopes: DataFrame, key: str = "object_id") -> DataFrame:
    """One deterministic envelope per message id.

    Keeps the copy with the smallest (sent_dttm, object_type, payload text).
    A redelivery usually repeats the same envelope, so any copy is right; the
    full ordering makes the choice independent of delivery order.  This is a
    plain grouped ``min`` of a struct: Spark combines copies map-side before
    the shuffle, and message ids are never hot keys.
    """
    order = [c for c in ("sent_dttm", "object_type", "payload", "object_id") if c != key]
    return (
        envelopes.groupBy(key)
        .agg(F.min(F.struct(*order)).alias("_m"))
        .select(key, "_m.*")
        .select(*ENVELOPE_COLUMNS)
    )


def not_yet_in(rows: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not in ``existing`` -- without shuffling ``existing``.

    A plain anti-join can only broadcast its right side, so a small batch
    against a large table would shuffle the table.  Instead the batch's keys
    (small) filter the table's key columns through a semi-join that
    broadcasts them, and the batch is then anti-joined with the few keys
    found.  The result is the same.
    """
    incoming = rows.select(*keys).distinct()
    found = existing.select(*keys).join(incoming, keys, "left_semi")
    return rows.join(found, keys, "left_anti")


def new_messages(envelopes: DataFrame, landed: DataFrame, key: str = "object_id") -> DataFrame:
    """Envelopes whose id is not in the landing table yet (replay-safe append)."""
    return not_yet_in(envelopes, landed, [key])


def redelivery_report(envelopes_with_ts: DataFrame) -> DataFrame:
    """Message ids delivered more than once and whether all copies agree.

    Input: parsed envelopes plus the broker ``timestamp``.  Copies agree when
    object_type, sent_dttm and the payload as parsed JSON are equal; the
    payload is compared in a canonical key-sorted form.
    """
    copy = F.struct(
        F.col("object_type"), F.col("sent_dttm"), F.coalesce(canonical_json(F.col("payload")), F.col("payload")).alias("p"),
        F.col("payload").isNull().alias("pnull"),
    )
    return (
        envelopes_with_ts.groupBy("object_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("partition").alias("partitions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.min(copy).alias("_lo"),
            F.max(copy).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select(
            "object_id",
            "copies",
            "partitions",
            "first_seen",
            "last_seen",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        )
    )


def topic_partition_audit(records: DataFrame) -> DataFrame:
    """Per log partition: volume, offsets, broken and unkeyed records, time range."""
    text = F.when(strict_json(F.col("value").cast("string")).isNotNull(), F.col("value").cast("string"))
    object_id = F.from_json(text, "object_id string").getField("object_id")
    per_partition = (
        records.select("topic", "partition", "offset", "key", "timestamp", text.alias("_text"), object_id.alias("_id"))
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_if(F.col("key").isNull()).alias("null_keys"),
            F.count_if(F.col("_text").isNull()).alias("unreadable"),
            F.count_if(F.col("_text").isNotNull() & F.col("_id").isNull()).alias("unkeyed"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    # One row per partition: the window over the topic sees a handful of rows.
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per_partition.withColumn("share", F.col("records") / topic_total)


def hourly_message_volume(records: DataFrame) -> DataFrame:
    """Records, distinct ids and bytes per broker hour and message type."""
    parsed = records.select("timestamp", "value").transform(with_envelope)
    object_type = F.when(F.col("object_id").isNotNull(), F.col("object_type"))
    return (
        parsed.select(
            F.date_trunc("hour", "timestamp").alias("hour"),
            object_type.alias("object_type"),
            F.when(F.col("object_id").isNotNull(), F.col("object_id")).alias("_id"),
            F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"),
        )
        .groupBy("hour", "object_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("_id").alias("distinct_ids"),
            F.sum("_bytes").cast("bigint").alias("bytes"),
        )
    )
