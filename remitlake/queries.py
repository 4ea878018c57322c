"""Named queries over a folder of the project's tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame; jobs that write tables put them in a
fresh folder under ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators import envelopes as env
from remitlake.operators import approx, files, lifecycle, merge, metrics, payloads, rates, turnover
from remitlake.operators import batches, network, quotes, recovery, revisions, sessions, shifts
from remitlake.plans import archive, company, current, daily, legacy, senders, staging
from remitlake.plans.daily import Warehouse
from remitlake.plans.ingest import ingest_records
from remitlake.schemas import ENVELOPE
from remitlake.session import configure, new_work_dir
from remitlake.sources.landing import read_landing
from remitlake.sources.sinks import write_quarantine
from remitlake.sources.tables import Tables, table_glob
from remitlake.streaming import alerts
from remitlake.streaming import jobs as streaming


def _tables(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return Tables(spark, folder)


# --- the log -----------------------------------------------------------------


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each log record into the envelope; unkeyed records are dropped."""
    return env.parse_envelopes(_tables(spark, folder).topic_records)


def validate_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed log records that cannot be landed, written to a quarantine folder."""
    t = _tables(spark, folder)
    bad = env.validate_envelopes(env.parse_envelopes(t.topic_records))
    return write_quarantine(bad, new_work_dir(spark, "envelope-quarantine"), ["partition", "offset"])


def dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One deterministic valid envelope per message id."""
    return current.log_messages(_tables(spark, folder).topic_records)


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once and whether the copies agree."""
    t = _tables(spark, folder)
    parsed = t.topic_records.select("partition", "timestamp", "value").transform(env.with_envelope)
    return env.redelivery_report(parsed.where(F.col("object_id").isNotNull()))


def topic_partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, offsets, broken and unkeyed records per log partition."""
    return env.topic_partition_audit(_tables(spark, folder).topic_records)


def hourly_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per broker hour and type, with distinct ids and bytes."""
    return env.hourly_message_volume(_tables(spark, folder).topic_records)


# --- payloads ----------------------------------------------------------------


def extract_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction rows of the landed TRANSACTION messages."""
    return payloads.extract_transactions(_tables(spark, folder).landed_messages)


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed TRANSACTION messages that fail typing, written to a quarantine table."""
    bad = payloads.validate_transactions(_tables(spark, folder).landed_messages)
    return write_quarantine(bad, new_work_dir(spark, "transaction-quarantine"), ["object_id"])


def extract_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rate rows of the landed CURRENCY messages."""
    return payloads.extract_rates(_tables(spark, folder).landed_messages)


# --- current state and merges --------------------------------------------------


def current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid report of every operation across staging, landing and log."""
    t = _tables(spark, folder)
    return current.current_transactions(t.staged_transactions, t.landed_messages, t.topic_records)


def current_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Newest quote per timestamp and pair across staging, landing and log."""
    t = _tables(spark, folder)
    return current.current_rates(t.staged_rates, t.landed_messages, t.topic_records)


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transactions merged with the log's transaction messages."""
    t = _tables(spark, folder)
    updates = payloads.extract_transactions(current.log_messages(t.topic_records))
    stored = staging.transactions_table(spark, new_work_dir(spark, "upsert-transactions"))
    stored.create(t.staged_transactions)
    staging.merge_into(stored, updates, merge.TRANSACTION_KEY, merge.TRANSACTION_ORDER)
    return stored.read().drop("day")


def upsert_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rates merged with the landed rate messages, full pair key."""
    t = _tables(spark, folder)
    return merge.upsert_rates(t.staged_rates, payloads.extract_rates(t.landed_messages))


def upsert_rates_narrow_key(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rates merged on (date_update, currency_code) only, as older loads did."""
    t = _tables(spark, folder)
    return merge.upsert_rates(
        t.staged_rates, payloads.extract_rates(t.landed_messages), keys=merge.RATE_NARROW_KEY
    )


def upsert_metrics(spark: SparkSession, folder: str, days_from: str = "2025-03-17") -> DataFrame:
    """Mart of staging, updated with the mart of current state for days from ``days_from``."""
    t = _tables(spark, folder)
    target = metrics.global_metrics(t.staged_transactions, t.staged_rates)
    fresh = metrics.global_metrics(
        current.current_transactions(t.staged_transactions, t.landed_messages, t.topic_records),
        current.current_rates(t.staged_rates, t.landed_messages, t.topic_records),
    ).where(F.col("date_update") >= F.lit(days_from).cast("date"))
    return merge.upsert_metrics(target, fresh)


# --- the mart ------------------------------------------------------------------


def global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction day and currency with a rate: amount, operations, senders."""
    t = _tables(spark, folder)
    return metrics.global_metrics(t.staged_transactions, t.staged_rates)


def global_metrics_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The mart with amount_total multiplied by the sender count, as older reports show it."""
    t = _tables(spark, folder)
    return metrics.global_metrics(t.staged_transactions, t.staged_rates, fanout_total=True)


def account_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged operations per sender, transaction day and currency."""
    return metrics.account_daily_counts(_tables(spark, folder).staged_transactions)


def currency_days_without_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-days with staged operations but no staged rate."""
    t = _tables(spark, folder)
    return metrics.currency_days_without_rates(t.staged_transactions, t.staged_rates)


def metrics_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Operations, amounts and senders for every subset of currency, status and type."""
    t = _tables(spark, folder)
    return metrics.metrics_cube(
        current.current_transactions(t.staged_transactions, t.landed_messages, t.topic_records)
    )


def mart_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each daily load changed the mart, from the landing table after ingest."""
    t = _tables(spark, folder)
    landed = current.all_messages(t.landed_messages, t.topic_records)
    return revisions.mart_revisions(
        t.staged_transactions, payloads.extract_transactions(landed), t.staged_rates, payloads.extract_rates(landed)
    )


# --- rates ---------------------------------------------------------------------


def _current(t: Tables) -> DataFrame:
    return current.current_transactions(t.staged_transactions, t.landed_messages, t.topic_records)


def _current_rates(t: Tables) -> DataFrame:
    return current.current_rates(t.staged_rates, t.landed_messages, t.topic_records)


def _daily_rates(t: Tables) -> DataFrame:
    return rates.rates_last_of_day(_current_rates(t))


def rates_last_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """The last positive quote of each day per currency pair."""
    return _daily_rates(_tables(spark, folder))


def rates_carry_forward(spark: SparkSession, folder: str, max_age_days: int = 3) -> DataFrame:
    """Daily rates with gaps filled from the pair's last quote up to ``max_age_days`` old."""
    return rates.rates_carry_forward(_daily_rates(_tables(spark, folder)), max_age_days)


def cross_rates_via_base(spark: SparkSession, folder: str, base: int = 840) -> DataFrame:
    """Daily rates completed through the base currency."""
    return rates.cross_rates_via_base(_daily_rates(_tables(spark, folder)), base)


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, non-positive and inverse-inconsistent quotes per day and pair."""
    t = _tables(spark, folder)
    cur = _current_rates(t)
    return rates.rate_quality(cur, rates.rates_last_of_day(cur))


def rate_paths_min_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest quotes to convert between two currencies per day."""
    return rates.rate_paths_min_hops(_daily_rates(_tables(spark, folder)))


# --- turnover --------------------------------------------------------------------


def _converted(t: Tables, base: int = 840, max_age_days: int = 0) -> DataFrame:
    return turnover.convert_amounts(_current(t), _daily_rates(t), base, max_age_days)


def convert_amounts(spark: SparkSession, folder: str, base: int = 840, max_age_days: int = 0) -> DataFrame:
    """Every current operation expressed exactly in the base currency."""
    conv = _converted(_tables(spark, folder), base, max_age_days)
    return conv.select(
        "operation_id", "day", "currency_code", "country", "status", "transaction_type", "amount", "rate", "amount_base"
    )


def turnover_dynamics(spark: SparkSession, folder: str, base: int = 840) -> DataFrame:
    """Company turnover per day in the base currency and its day-over-day change."""
    return turnover.turnover_dynamics(_converted(_tables(spark, folder), base))


def turnover_drivers(spark: SparkSession, folder: str, base: int = 840) -> DataFrame:
    """Each currency's, country's and type's part of the daily turnover change."""
    conv = _converted(_tables(spark, folder), base)
    return turnover.turnover_drivers(conv, turnover.turnover_dynamics(conv))


def turnover_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose turnover departs strongly from the preceding four weeks."""
    return turnover.turnover_anomalies(turnover.turnover_dynamics(_converted(_tables(spark, folder))))


def top_senders_daily(spark: SparkSession, folder: str, k: int = 10, base: int = 840) -> DataFrame:
    """The k senders with the most completed base-currency turnover each day."""
    return turnover.top_senders_daily(_converted(_tables(spark, folder), base), k)


def net_flow_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Completed incoming versus outgoing native amounts per day and currency."""
    return turnover.net_flow_by_direction(_current(_tables(spark, folder)))


def metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly operations, senders and turnover per currency, per month and overall."""
    return turnover.metrics_rollup(_converted(_tables(spark, folder)))


def turnover_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's daily turnover per currency from same-weekday history."""
    return turnover.turnover_forecast(_converted(_tables(spark, folder)))


def turnover_rate_effect(spark: SparkSession, folder: str, base: int = 840) -> DataFrame:
    """Each currency's daily turnover change, split into volume and exchange rates."""
    t = _tables(spark, folder)
    return turnover.turnover_rate_effect(_current(t), _daily_rates(t), base)


def country_flows(spark: SparkSession, folder: str, base: int = 840) -> DataFrame:
    """Turnover per day between the countries of senders and receivers."""
    t = _tables(spark, folder)
    return turnover.country_flows(_current(t), _daily_rates(t), base)


def company_turnover(spark: SparkSession, folder: str, base: int = 840) -> DataFrame:
    """Turnover per day and country over the log and every service's files, from ingest to the stored table."""
    t = _tables(spark, folder)
    return company.turnover_of_all_services(spark, t, new_work_dir(spark, "company"), base)


def sender_cohorts_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Retention and turnover of senders by the week they first sent in."""
    return turnover.sender_cohorts_weekly(_converted(_tables(spark, folder)))


def account_balance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statement of every account and currency, with the running net."""
    return turnover.account_balance_daily(_current(_tables(spark, folder)))


def convert_at_last_quote(spark: SparkSession, folder: str, base: int = 840) -> DataFrame:
    """Every current operation valued at the last quote before it was executed."""
    t = _tables(spark, folder)
    return quotes.convert_at_last_quote(_current(t), _current_rates(t), base)


def turnover_change_drilldown(spark: SparkSession, folder: str, threshold: float = 0.1, base: int = 840) -> DataFrame:
    """The combinations of currency, country and type that made each day's turnover change."""
    conv = _converted(_tables(spark, folder), base)
    days = turnover.day_spine(conv)
    return shifts.change_drilldown(conv, days.where(F.col("day") > days.agg(F.min("day")).scalar()), threshold)


def turnover_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Since when each currency's turnover has been on its present level, and the levels before."""
    return shifts.level_shifts(_current(_tables(spark, folder)))


# --- operations ----------------------------------------------------------------


def _messages(t: Tables) -> DataFrame:
    return lifecycle.one_per_message(current.message_transactions(t.landed_messages, t.topic_records))


def status_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered status path of every operation from its messages."""
    return lifecycle.status_paths(_messages(_tables(spark, folder)))


def settlement_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Queued-to-done latency per queue day and currency."""
    return lifecycle.settlement_latency(_messages(_tables(spark, folder)))


def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many queued operations reach each later status."""
    return lifecycle.status_funnel(_messages(_tables(spark, folder)))


def late_messages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late and other-day transaction messages per send day."""
    return lifecycle.late_messages_report(_messages(_tables(spark, folder)))


def stuck_operations(spark: SparkSession, folder: str, hours: float = 24) -> DataFrame:
    """Operations still queued or in progress long after their last status."""
    return lifecycle.stuck_operations(_current(_tables(spark, folder)), hours=hours)


def chargeback_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of completed operations ending in a chargeback per day and currency."""
    return lifecycle.chargeback_rate_daily(_current(_tables(spark, folder)))


def day_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Operations that later messages moved to another transaction day."""
    t = _tables(spark, folder)
    return lifecycle.day_moves(t.staged_transactions, _current(t))


def sender_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active, new and rolling 7/30-day active senders."""
    cur = _current(_tables(spark, folder))
    spine = turnover.day_spine(cur.select(F.to_date("transaction_dt").alias("day")))
    return lifecycle.sender_activity_daily(cur, spine)


def sender_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Top sender share and concentration index per day and currency."""
    return lifecycle.sender_concentration(_current(_tables(spark, folder)))


def linked_accounts(spark: SparkSession, folder: str, least_payments: int = 2) -> DataFrame:
    """Groups of accounts that repeatedly move money among each other."""
    return network.linked_accounts(_current(_tables(spark, folder)), least_payments)


def circular_payments(spark: SparkSession, folder: str, most: int = 4, hours: int = 72) -> DataFrame:
    """Money that returns to its sender through other accounts within days."""
    return network.circular_payments(_current(_tables(spark, folder)), most, hours)


# --- sketches and samples ------------------------------------------------------------


def distinct_senders_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct senders per currency for every range of days, from stored daily summaries."""
    table = senders.summary_table(spark, new_work_dir(spark, "senders"))
    senders.summarise_days(table, _current(_tables(spark, folder)))
    return senders.distinct_senders(table)


def approx_distinct_senders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct senders per day and currency."""
    return approx.approx_distinct_senders_daily(_current(_tables(spark, folder)))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90, p99 of completed amounts per day and currency."""
    return approx.approx_amount_quantiles(_current(_tables(spark, folder)))


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Senders holding a large share of the log's records."""
    return approx.approx_heavy_senders(_tables(spark, folder).topic_records)


def sampled_turnover_estimate(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    """Sample-based daily native turnover per currency with confidence intervals."""
    return approx.sampled_turnover_estimate(_current(_tables(spark, folder)), fraction)


# --- the file feed -----------------------------------------------------------------


def ingest_file_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, valid lines of the file feed; bad lines quarantined; staged by day."""
    from remitlake.plans.files import stage_file_exports

    t = _tables(spark, folder)
    return stage_file_exports(spark, t.file_transactions, new_work_dir(spark, "file-exports"))


def file_export_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, repeats, invalid lines and operations."""
    return files.file_export_audit(_tables(spark, folder).file_transactions)


def consolidate_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """One row per operation across the message and file feeds."""
    t = _tables(spark, folder)
    return files.consolidate_feeds(_current(t), files.ingest_file_exports(t.file_transactions))


def reconcile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Operations in both feeds and the fields on which they disagree."""
    t = _tables(spark, folder)
    return files.reconcile_feeds(_current(t), files.ingest_file_exports(t.file_transactions))


def country_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw country spellings mapped to one normalised name."""
    t = _tables(spark, folder)
    return files.country_spellings(t.staged_transactions, t.file_transactions)


def csv_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Text rows of the CSV files that another service delivers; records cut short are quarantined."""
    return company.read_exports(spark, _tables(spark, folder).export_files, new_work_dir(spark, "csv-exports"))


def recover_operation_ids(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """The operations behind reports of any service whose only fault is their operation id."""
    t = _tables(spark, folder)
    exports = company.read_exports(spark, t.export_files, new_work_dir(spark, "recovery"))
    lines = t.file_transactions.unionByName(exports)
    operations = files.consolidate_feeds(_current(t), files.ingest_file_exports(lines))
    lost = (
        recovery.lost_messages(current.all_messages(t.landed_messages, t.topic_records))
        .unionByName(recovery.lost_lines(t.file_transactions, "files"))
        .unionByName(recovery.lost_lines(exports, "exports"))
    )
    return recovery.recover_operation_ids(lost.checkpoint(), operations, days)


# --- quality -------------------------------------------------------------------------


# --- jobs: ingest, staging, daily run --------------------------------------------------


def _last_send_day(landed: DataFrame):
    """The most recent UTC send day of the landing table (one scalar)."""
    return landed.agg(F.max(F.to_date("sent_dttm"))).first()[0]


def _warehouse(spark: SparkSession, t: Tables, name: str) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, name))
    wh.initialise(t.staged_transactions, t.staged_rates)
    return wh


def ingest_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest of the log into a copy of the landing table; returns the appended rows."""
    t = _tables(spark, folder)
    root = new_work_dir(spark, "ingest")
    return ingest_records(spark, t.topic_records, f"{root}/landing", f"{root}/quarantine", t.landed_messages)


def ingest_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest of the log into a copy of the landing table; returns the landing table."""
    t = _tables(spark, folder)
    root = new_work_dir(spark, "ingest-stream")
    landing = f"{root}/landing"
    stream = streaming.log_stream(spark, table_glob(folder, "topic_records"))
    streaming.ingest_stream(spark, stream, landing, f"{root}/quarantine", f"{root}/checkpoint", t.landed_messages)
    return read_landing(spark, landing, base=t.landed_messages)


def load_staging_day(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Load one send day (default: the latest landed) into staging; returns staged transactions."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, t, "staging-day")
    wh.load_day(t.landed_messages, day or _last_send_day(t.landed_messages))
    return wh.transactions.read().drop("day")


def load_staging_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed send day into staging; returns staged transactions."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, t, "staging-all")
    wh.load_all(t.landed_messages)
    return wh.transactions.read().drop("day")


def affected_days(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Transaction and rate days a one-day staging load changes."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, t, "affected-days")
    tx_days, rate_days = wh.load_day(t.landed_messages, day or _last_send_day(t.landed_messages))
    return staging.affected_days(spark, tx_days, rate_days)


def run_day(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Daily job on copies of staging and mart: load send day ``day`` (default yesterday), refresh the mart."""
    t = _tables(spark, folder)
    return daily.run_day(_warehouse(spark, t, "run-day"), t.landed_messages, day)


def end_to_end_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log, load every landed day into staging, and return the mart."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, t, "end-to-end")
    landing = f"{wh.root}/landing"
    ingest_records(spark, t.topic_records, landing, f"{wh.root}/quarantine/records", t.landed_messages)
    return daily.rebuild_all(wh, read_landing(spark, landing, base=t.landed_messages))


def backfill_mart(spark: SparkSession, folder: str, first=None, last=None) -> DataFrame:
    """Load a range of send days (default: all landed) and return the complete stored mart."""
    t = _tables(spark, folder)
    return daily.backfill(_warehouse(spark, t, "backfill"), t.landed_messages, first, last)


def cap_batch(spark: SparkSession, folder: str, day=None, tag: str = "TRANSACTION", n: int = 10000) -> DataFrame:
    """The first ``n`` landed messages of one send day and type, in send order, ranked."""
    t = _tables(spark, folder)
    landed = t.landed_messages
    return batches.cap_batch(landed, day or _last_send_day(landed), tag, n)


def write_staging_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transactions written by transaction day and read back."""
    t = _tables(spark, folder)
    return archive.write_staging_by_day(t.staged_transactions, f"{new_work_dir(spark, 'by-day')}/transactions")


def archive_by_age(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Archive copy of staged transactions bucketed by age and read back."""
    t = _tables(spark, folder)
    return archive.archive_by_age(t.staged_transactions, f"{new_work_dir(spark, 'archive')}/transactions", as_of)


def legacy_daily_load(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """The older daily load reproduced: capped unordered extract, narrow rate key, send-day mart."""
    t = _tables(spark, folder)
    return legacy.legacy_daily_load(
        t.landed_messages, t.staged_transactions, t.staged_rates, day or _last_send_day(t.landed_messages)
    )


# --- streams -----------------------------------------------------------------------------


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of unlandable log records, written by a stream."""
    root = new_work_dir(spark, "stream-quarantine")
    configure(spark)
    stream = streaming.log_stream(spark, table_glob(folder, "topic_records"))
    streaming.quarantine_stream(spark, stream, f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/quarantine")


def stream_operation_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each operation's current state kept up to date from the log as a stream."""
    t = _tables(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "stream-state"))
    wh.transactions.base = t.staged_transactions
    stream = streaming.log_stream(spark, table_glob(folder, "topic_records"))
    streaming.operation_state_stream(spark, stream, wh, f"{wh.root}/checkpoint")
    return wh.transactions.read().drop("day")


def stream_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain as a stream: land, stage and refresh mart days per micro-batch."""
    t = _tables(spark, folder)
    wh = _warehouse(spark, t, "stream-mart")
    # Landed messages not staged yet are loaded first, as the batch chain does.
    tx_days, rate_days = wh.load_all(t.landed_messages)
    wh.refresh_mart(tx_days, rate_days)
    stream = streaming.log_stream(spark, table_glob(folder, "topic_records"))
    streaming.mart_refresh_stream(spark, stream, wh, f"{wh.root}/landing", f"{wh.root}/checkpoint", t.landed_messages)
    return wh.mart_rows()


def stream_hourly_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly completed operations and native amount per currency, from a stream."""
    root = new_work_dir(spark, "stream-hourly")
    configure(spark)
    stream = streaming.log_stream(spark, table_glob(folder, "topic_records"))
    hourly = streaming.hourly_turnover_stream(spark, stream, root, f"{root}/checkpoint")
    return hourly.read().drop("day")


def stream_sender_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per sending account from the log's queued messages."""
    root = new_work_dir(spark, "stream-sessions")
    configure(spark)
    stream = streaming.log_stream(spark, table_glob(folder, "topic_records"))
    events = streaming.queued_events_stream(spark, stream, root, f"{root}/checkpoint")
    return sessions.sessions(events.read(), "account_number_from", "transaction_dt")


def settlement_alerts(spark: SparkSession, folder: str, limit_minutes: int = 60) -> DataFrame:
    """Operations neither completed nor blocked within the limit of being queued, from a stream."""
    root = new_work_dir(spark, "settlement-alerts")
    configure(spark)
    stream = streaming.log_stream(spark, table_glob(folder, "topic_records"))
    table = alerts.settlement_alerts_stream(spark, stream, root, f"{root}/checkpoint", dt.timedelta(minutes=limit_minutes))
    return table.read().drop("day")


def dedup_stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming dedup by message id with a five-minute lateness allowance."""
    root = new_work_dir(spark, "stream-dedup")
    configure(spark)
    stream = streaming.log_stream(spark, table_glob(folder, "topic_records"))
    streaming.write_stream_to_folder(streaming.dedup_with_watermark(stream), f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(ENVELOPE).parquet(f"{root}/out")


# --- monitoring ------------------------------------------------------------------------


def mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows a refresh from current state would change: how stale the stored mart is."""
    t = _tables(spark, folder)
    stored = metrics.global_metrics(t.staged_transactions, t.staged_rates)
    fresh = metrics.global_metrics(_current(t), _current_rates(t))
    return metrics.mart_drift(stored, fresh)


def conversion_coverage(spark: SparkSession, folder: str, base: int = 840, max_age_days: int = 3) -> DataFrame:
    """Per day and currency: can operations be converted to the base currency, and how."""
    t = _tables(spark, folder)
    return turnover.conversion_coverage(_current(t), _daily_rates(t), base, max_age_days)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many operations moved from one status to the next, and how long it took."""
    return lifecycle.status_transitions(_messages(_tables(spark, folder)))
