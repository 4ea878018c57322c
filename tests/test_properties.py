"""Properties of the keyed merge: any split or order of updates, and replays, give one table."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from remitlake.operators import merge
from remitlake.schemas import STAGED_TRANSACTION
from tests.helpers import rows_of

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 4, 1)

update = st.tuples(
    st.integers(0, 4),  # operation
    st.integers(0, 72),  # hours after BASE: the transaction time
    st.integers(0, 3),  # seconds of send delay
    st.sampled_from(["queued", "in_progress", "done", "chargeback"]),
    st.integers(-5, 5_000_000_000),  # amount, beyond 32 bits too
)


def _rows(spark, items, prefix):
    """Transaction rows for (index, update) pairs; the message id keeps the index."""
    rows = []
    for i, (op, hours, delay, status, amount) in items:
        when = BASE + dt.timedelta(hours=hours)
        rows.append(
            (
                f"00000000-0000-4000-8000-{op:012d}", 1, 2, 978, "germany", status, "sbp_outgoing", amount, when,
                (when + dt.timedelta(seconds=delay)).replace(tzinfo=UTC), f"{prefix}-{i:03d}",
            )
        )
    return spark.createDataFrame(rows, STAGED_TRANSACTION)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(update, min_size=1, max_size=12), st.lists(update, max_size=6), st.randoms())
def test_merge_is_order_free_and_idempotent(spark, updates, stored, rnd):
    target = _rows(spark, list(enumerate(stored)), "s")
    indexed = list(enumerate(updates))
    all_at_once = merge.upsert_transactions(target, _rows(spark, indexed, "u"))
    rnd.shuffle(indexed)
    cut = len(indexed) // 2
    step = target
    for part in (indexed[cut:], indexed[:cut]):
        step = merge.upsert_transactions(step, _rows(spark, part, "u"))
    assert rows_of(step) == rows_of(all_at_once)
    assert rows_of(merge.upsert_transactions(all_at_once, _rows(spark, indexed, "u"))) == rows_of(all_at_once)
