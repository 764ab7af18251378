"""The connectivity environment of the device an order was dispatched to.

For each order dispatched to a device the report gives

* poll statistics in windows around the order's creation time (by default
  three minutes before, three minutes after and one hour before),
* the device's nearest poll on either side of the order, over unbounded time,
* the device's last connectivity status strictly before the order.

Conventions shared by every job here:

* an order is one ``order_id`` with a device; repeated order rows are one order;
* a poll matches an order when the device ids are equal (exact text) and the
  poll has a time; re-delivered polls (same ``id``) count once;
* offset = poll time minus order time, both cut to whole seconds first;
* windows include both ends, so a poll at offset 0 counts in every window.

Plan: one interval join (orders x polls over the span of all windows, on
device and time bucket) feeds every window metric; one as-of pass gives the
nearest polls on both sides and another the status.  Polls of one second with
equal codes are joined as one row with their number, so the pairs of a device
with very many polls stay few, and they are aggregated right after the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.text import join_code_counts, join_codes
from eventscope.functions.time import (
    REPORT_PERIODS,
    RelativeWindow,
    epoch_seconds,
    from_epoch_seconds,
    windows_for,
)
from eventscope.operators.dedup import distinct_records
from eventscope.operators.partitions import partition_by
from eventscope.operators.relational import window_conditional_count, window_distinct_values
from eventscope.operators.temporal import asof_join, asof_lookups, interval_join

#: HTTP status codes the pivot gives a column of their own; any other
#: non-null status counts in ``c_other``.
KNOWN_STATUS_CODES = (0, 200, 304, 401, 429, 502, 503, 504)

OK_STATUS = 200

#: The nine metrics computed for every window, in output order.
WINDOW_METRICS = (
    "polls",
    "ok",
    "no_error",
    "status_types",
    "error_types",
    "status_codes",
    "error_codes",
    "status_counts",
    "error_counts",
)

_ORDER_SEC = "_order_sec"
_POLL_SEC = "_poll_sec"


# ---------------------------------------------------------------------------
# Inputs


def dispatched_orders(orders: DataFrame) -> DataFrame:
    """One row per order with a device, with its creation second (NULL if no time)."""
    return (
        distinct_records(
            orders.where(F.col("device_id").isNotNull()),
            "order_id",
            ["device_id", "order_creation_time"],
        )
        .withColumn(_ORDER_SEC, epoch_seconds("order_creation_time"))
    )


def timed_polls(polls: DataFrame) -> DataFrame:
    """Polls that can match an order (device and time present), with their second.

    Re-delivered polls are kept; each consumer removes them where counts
    depend on it.
    """
    return polls.where(
        F.col("device_id").isNotNull() & F.col("creation_time").isNotNull()
    ).withColumn(_POLL_SEC, epoch_seconds("creation_time"))


def order_poll_pairs(
    orders: DataFrame,
    polls: DataFrame,
    lo: int,
    hi: int,
    distinct_polls: bool = True,
    payload: Sequence[str] = ("status_code", "error_code"),
) -> DataFrame:
    """Each prepared order with every matching poll whose offset is in ``[lo, hi]``.

    ``payload`` names the poll columns the caller reads; only those are
    carried, so a caller that counts pairs reads no code columns at all.

    Columns: ``order_id``, ``poll_id``, ``offset_seconds``, then ``payload``.  ``orders`` and ``polls`` come from
    :func:`dispatched_orders` and :func:`timed_polls`.
    """
    pairs = interval_join(
        orders.select("order_id", "device_id", _ORDER_SEC),
        polls.select("device_id", "id", _POLL_SEC, *payload),
        by=["device_id"],
        anchor_key=_ORDER_SEC,
        event_key=_POLL_SEC,
        lo=lo,
        hi=hi,
        dedup_on=["id"] if distinct_polls else (),
    )
    return pairs.select(
        "order_id",
        F.col("id").alias("poll_id"),
        (F.col(_POLL_SEC) - F.col(_ORDER_SEC)).alias("offset_seconds"),
        *payload,
    )


def expected_pairs(orders: DataFrame, polls: DataFrame, lo: int, hi: int) -> int:
    """About how many rows :func:`order_poll_pairs` has, without making them.

    Polls are counted per device and piece of time as long as the interval, which covers
    half of the two pieces that it touches, on average."""
    length = F.lit(max(hi - lo, 1))
    counts = polls.groupBy("device_id", F.floor(F.col(_POLL_SEC) / length).alias("_piece")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    first = F.floor((F.col(_ORDER_SEC) + lo) / length)
    touched = orders.select("device_id", F.explode(F.array(first, first + 1)).alias("_piece"))
    total = touched.join(counts, ["device_id", "_piece"]).agg(F.sum("_n")).first()[0]
    return (total or 0) // 2


def order_poll_counts(
    orders: DataFrame,
    polls: DataFrame,
    lo: int,
    hi: int,
    distinct_polls: bool = True,
    payload: Sequence[str] = ("status_code", "error_code"),
    bucket_width: int | None = None,
) -> DataFrame:
    """As :func:`order_poll_pairs`, with one row for all polls of a second that are equal
    in ``payload``: their number is in ``polls``, in place of ``poll_id``."""
    counted = interval_join(
        orders.select("order_id", "device_id", _ORDER_SEC),
        polls.select("device_id", *(["id"] if distinct_polls else []), _POLL_SEC, *payload),
        by=["device_id"],
        anchor_key=_ORDER_SEC,
        event_key=_POLL_SEC,
        lo=lo,
        hi=hi,
        dedup_on=["id"] if distinct_polls else (),
        bucket_width=bucket_width,
        count_as="polls",
    )
    return counted.select(
        "order_id", (F.col(_POLL_SEC) - F.col(_ORDER_SEC)).alias("offset_seconds"), *payload, "polls"
    )


def polls_if(condition: Column) -> Column:
    """The number of polls in the rows of :func:`order_poll_counts` that meet a condition."""
    return F.sum(F.when(condition, F.col("polls")).otherwise(0))


def _span(windows: Sequence[RelativeWindow]) -> tuple[int, int]:
    return min(w.lo for w in windows), max(w.hi for w in windows)


# ---------------------------------------------------------------------------
# Window metrics


def window_code_counts(pairs: DataFrame, windows: Sequence[RelativeWindow]) -> DataFrame:
    """Per order, status code and error code: the number of polls in each window.

    ``pairs`` are single (:func:`order_poll_pairs`) or counted (:func:`order_poll_counts`).
    Columns ``n_<label>``.  Grouping right after the join keeps the shuffle
    to one row per order and code combination.
    """
    off = F.col("offset_seconds")
    if "polls" not in pairs.columns:
        pairs = pairs.withColumn("polls", F.lit(1).cast("long"))
    return pairs.groupBy("order_id", "status_code", "error_code").agg(
        *[polls_if(w.contains(off)).alias(f"n_{w.label}") for w in windows]
    )


#: Windows at least this long, in seconds, are counted from whole hours where they can be.
WIDE_WINDOW = 2 * 3600
_HOUR = 3600


def wide_window_code_counts(
    orders: DataFrame, polls: DataFrame, windows: Sequence[RelativeWindow]
) -> DataFrame:
    """As :func:`window_code_counts`, for windows of ``WIDE_WINDOW`` and more, without
    pairing orders with all their polls.

    Polls are first counted per device, hour and codes.  A window takes these counts for
    the hours it covers, and single polls only for the part hours at its two ends.
    An order meets the counts of a whole day at once, so it is repeated for the days of
    its windows, not for their hours, and most of its counts are summed in one task."""
    timed = polls.where(F.col("device_id").isNotNull() & F.col(_POLL_SEC).isNotNull())
    distinct = partition_by(
        timed.select("device_id", "id", _POLL_SEC, "status_code", "error_code")
        .withColumn("_hour", F.floor(F.col(_POLL_SEC) / F.lit(_HOUR))),
        "device_id", "_hour",
    ).distinct()
    hourly = distinct.groupBy("device_id", "_hour", "status_code", "error_code").agg(F.count(F.lit(1)).alias("_n"))
    spans = orders.where(F.col(_ORDER_SEC).isNotNull()).select(
        "order_id", "device_id",
        F.inline(F.array(*(
            F.struct(
                F.lit(w.label).alias("_label"),
                (F.col(_ORDER_SEC) + w.lo).alias("_from"),
                (F.col(_ORDER_SEC) + w.hi).alias("_to"),
            )
            for w in windows
        ))),
    ).withColumns({
        "_first": F.ceil(F.col("_from") / _HOUR),  # the whole hours from _first up to, not including, _end
        "_end": F.floor((F.col("_to") + 1) / _HOUR),
    })
    # What is never NULL adds no filter of its own to the polls, so that their shuffle is shared.
    day = F.coalesce(F.floor(F.col("_hour") / 24), F.lit(0))
    whole = spans.select(
        "order_id", "device_id", "_label", "_first", "_end",
        F.explode(F.sequence(F.floor(F.col("_first") / 24), F.floor((F.col("_end") - 1) / 24))).alias("_day"),
    ).join(hourly.withColumn("_day", day), ["device_id", "_day"]).where(
        "_first <= _hour and _hour < _end"
    )
    ends = spans.select(
        "order_id", "device_id", "_label",
        F.inline(F.array(
            F.struct("_from", (F.col("_first") * _HOUR - 1).alias("_to")),
            F.struct((F.col("_end") * _HOUR).alias("_from"), "_to"),
        )),
    ).where("_from <= _to")
    single = ends.withColumn("_hour", F.floor(F.col("_from") / _HOUR)).join(distinct, ["device_id", "_hour"]).where(
        F.col(_POLL_SEC).between(F.col("_from"), F.col("_to"))
    )
    columns = ["order_id", "_label", "status_code", "error_code", "_n"]
    counted = whole.select(*columns).unionByName(single.withColumn("_n", F.lit(1).cast("long")).select(*columns))
    return counted.groupBy("order_id", "status_code", "error_code").agg(
        *[F.sum(F.when(F.col("_label") == w.label, F.col("_n")).otherwise(0)).alias(f"n_{w.label}") for w in windows]
    )


def all_window_code_counts(
    orders: DataFrame, polls: DataFrame, windows: Sequence[RelativeWindow]
) -> DataFrame:
    """Per order and codes, the polls in each window, whatever the windows' lengths."""
    wide = [w for w in windows if w.hi - w.lo >= WIDE_WINDOW]
    near = [w for w in windows if w not in wide]
    parts = []
    if near:
        # In buckets of an hour, both kinds of windows share one shuffle of the polls.
        width = _HOUR if wide else None
        parts.append(window_code_counts(order_poll_counts(orders, polls, *_span(near), bucket_width=width), near))
    if wide:
        parts.append(wide_window_code_counts(orders, polls, wide))
    if len(parts) == 1:
        return parts[0]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.groupBy("order_id", "status_code", "error_code").agg(
        *[F.coalesce(F.sum(f"n_{w.label}"), F.lit(0)).alias(f"n_{w.label}") for w in windows]
    )


def _per_code(codes: Column, field: str, n: str) -> Column:
    """Sorted ``struct(code, n)`` for the distinct non-null values of ``field``
    among ``codes`` entries with a positive count ``n``."""
    present = F.filter(codes, lambda x: x[field].isNotNull() & (x[n] > 0))
    values = F.array_sort(F.array_distinct(F.transform(present, lambda x: x[field])))
    return F.transform(
        values,
        lambda v: F.struct(
            v.alias("code"),
            F.aggregate(
                F.filter(present, lambda x: x[field] == v),
                F.lit(0).cast("long"),
                lambda acc, x: acc + x[n],
            ).alias("n"),
        ),
    )


def window_metrics(code_counts: DataFrame, windows: Sequence[RelativeWindow]) -> DataFrame:
    """Per order with at least one pair, the nine metrics of every window as
    ``<metric>_<label>`` columns."""
    n_cols = [f"n_{w.label}" for w in windows]
    status, error = F.col("status_code"), F.col("error_code")
    grouped = code_counts.groupBy("order_id").agg(
        *[F.sum(n).alias(f"polls_{w.label}") for w, n in zip(windows, n_cols)],
        *[
            F.sum(F.when(status == OK_STATUS, F.col(n)).otherwise(0)).alias(f"ok_{w.label}")
            for w, n in zip(windows, n_cols)
        ],
        *[
            F.sum(F.when(error.isNull(), F.col(n)).otherwise(0)).alias(f"no_error_{w.label}")
            for w, n in zip(windows, n_cols)
        ],
        F.collect_list(F.struct("status_code", "error_code", *n_cols)).alias("_codes"),
    )
    # Each window's per-code arrays are built once, then read by four columns.
    arrays = grouped.select(
        "*",
        *[_per_code(F.col("_codes"), "status_code", n).alias(f"_st_{w.label}") for w, n in zip(windows, n_cols)],
        *[_per_code(F.col("_codes"), "error_code", n).alias(f"_er_{w.label}") for w, n in zip(windows, n_cols)],
    ).drop("_codes")
    out = [F.col("order_id")]
    for w in windows:
        st, er = F.col(f"_st_{w.label}"), F.col(f"_er_{w.label}")
        out += [
            F.col(f"polls_{w.label}"),
            F.col(f"ok_{w.label}"),
            F.col(f"no_error_{w.label}"),
            F.size(st).cast("long").alias(f"status_types_{w.label}"),
            F.size(er).cast("long").alias(f"error_types_{w.label}"),
            join_codes(F.transform(st, lambda p: p["code"])).alias(f"status_codes_{w.label}"),
            join_codes(F.transform(er, lambda p: p["code"])).alias(f"error_codes_{w.label}"),
            join_code_counts(st).alias(f"status_counts_{w.label}"),
            join_code_counts(er).alias(f"error_counts_{w.label}"),
        ]
    return arrays.select(*out)


def _metric_columns(windows: Sequence[RelativeWindow]) -> list[str]:
    return [f"{m}_{w.label}" for w in windows for m in WINDOW_METRICS]


def _fill_empty_windows(df: DataFrame, windows: Sequence[RelativeWindow]) -> list[Column]:
    """Metric columns with 0 and '' for orders that had no pair at all."""
    cols = []
    for w in windows:
        for m in WINDOW_METRICS:
            name = f"{m}_{w.label}"
            empty = F.lit("") if m.endswith(("_codes", "_counts")) else F.lit(0).cast("long")
            cols.append(F.coalesce(df[name], empty).alias(name))
    return cols


def wide_window_metrics(
    orders: DataFrame, polls: DataFrame, windows: Sequence[RelativeWindow]
) -> DataFrame:
    """Every prepared order with its nine metrics per window (zero-filled)."""
    metrics = window_metrics(all_window_code_counts(orders, polls, windows), windows)
    joined = orders.join(metrics, "order_id", "left")
    return joined.select(
        "order_id", "device_id", "order_creation_time", _ORDER_SEC,
        *_fill_empty_windows(joined, windows),
    )


def polling_window_stats(
    dispatch_orders: DataFrame, polling: DataFrame, periods: Sequence[int] = REPORT_PERIODS
) -> DataFrame:
    """The nine poll metrics per dispatched order and window, one row per order
    and window (``window_label``), for any signed periods."""
    windows = windows_for(periods)
    wide = wide_window_metrics(dispatched_orders(dispatch_orders), timed_polls(polling), windows)
    rows = F.array(
        *[
            F.struct(
                F.lit(w.label).alias("window_label"),
                *[F.col(f"{m}_{w.label}").alias(m) for m in WINDOW_METRICS],
            )
            for w in windows
        ]
    )
    return wide.select("order_id", F.inline(rows))


def poll_counts(
    dispatch_orders: DataFrame, polling: DataFrame, periods: Sequence[int] = REPORT_PERIODS
) -> DataFrame:
    """Per dispatched order, the number of device polls in each window."""
    windows = windows_for(periods)
    orders = dispatched_orders(dispatch_orders)
    lo, hi = _span(windows)
    pairs = order_poll_counts(orders, timed_polls(polling), lo, hi, payload=())
    off = F.col("offset_seconds")
    counts = pairs.groupBy("order_id").agg(
        *[polls_if(w.contains(off)).alias(f"polls_{w.label}") for w in windows]
    )
    joined = orders.join(counts, "order_id", "left")
    return joined.select(
        "order_id",
        *[
            F.coalesce(joined[f"polls_{w.label}"], F.lit(0).cast("long")).alias(f"polls_{w.label}")
            for w in windows
        ],
    )


def _counts_by_window(
    dispatch_orders: DataFrame, polling: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Per order, window (``window_label``) and codes with any: the matching ``polls``."""
    windows = windows_for(periods)
    counts = all_window_code_counts(dispatched_orders(dispatch_orders), timed_polls(polling), windows)
    by_window = F.array(
        *[F.struct(F.lit(w.label).alias("window_label"), F.col(f"n_{w.label}").alias("polls")) for w in windows]
    )
    return counts.select("order_id", "status_code", "error_code", F.inline(by_window)).where("polls > 0")


def status_code_counts(
    dispatch_orders: DataFrame, polling: DataFrame, periods: Sequence[int] = REPORT_PERIODS
) -> DataFrame:
    """Per dispatched order, window and non-null status code: matching polls."""
    return (
        _counts_by_window(dispatch_orders, polling, periods)
        .where(F.col("status_code").isNotNull())
        .groupBy("order_id", "window_label", "status_code")
        .agg(F.sum("polls").alias("polls"))
    )


def error_code_counts(
    dispatch_orders: DataFrame, polling: DataFrame, periods: Sequence[int] = REPORT_PERIODS
) -> DataFrame:
    """Per dispatched order, window and non-null error code (as stored): matching polls."""
    return (
        _counts_by_window(dispatch_orders, polling, periods)
        .where(F.col("error_code").isNotNull())
        .groupBy("order_id", "window_label", "error_code")
        .agg(F.sum("polls").alias("polls"))
    )


def status_code_pivot(
    dispatch_orders: DataFrame,
    polling: DataFrame,
    periods: Sequence[int] = REPORT_PERIODS,
    codes: Sequence[int] = KNOWN_STATUS_CODES,
) -> DataFrame:
    """Per dispatched order and window, poll counts for ``codes`` as ``c_<code>``
    columns and ``c_other`` for any other non-null status; zero-filled, three
    rows per order.

    Conditional counts in one aggregate replace ``pivot()``: one pass, and
    the column set never depends on the data.
    """
    windows = windows_for(periods)
    status = F.col("status_code")
    counted = (
        _counts_by_window(dispatch_orders, polling, periods)
        .groupBy("order_id", "window_label")
        .agg(
            *[polls_if(status == c).alias(f"c_{c}") for c in codes],
            polls_if(status.isNotNull() & ~status.isin(*codes)).alias("c_other"),
        )
    )
    grid = dispatched_orders(dispatch_orders).select(
        "order_id", F.explode(F.array(*[F.lit(w.label) for w in windows])).alias("window_label")
    )
    joined = grid.join(counted, ["order_id", "window_label"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "order_id",
        "window_label",
        *[F.coalesce(F.col(f"c_{c}"), zero).alias(f"c_{c}") for c in codes],
        F.coalesce(F.col("c_other"), zero).alias("c_other"),
    )


def order_window_poll_pairs(
    dispatch_orders: DataFrame, polling: DataFrame, lo: int = -180, hi: int = 180
) -> DataFrame:
    """Each dispatched order with every matching poll at offset ``[lo, hi]``,
    plus the order's pair count and its distinct status codes (ascending)."""
    orders, polls = dispatched_orders(dispatch_orders), timed_polls(polling)
    # Window functions over one order's pairs, which are bounded by its
    # device's polls in hi - lo seconds: one shuffle by order, no self-join.
    # A busy device has many more pairs than polls, so the tasks go by the pairs.
    pairs = partition_by(
        order_poll_pairs(orders, polls, lo, hi), "order_id", expected=expected_pairs(orders, polls, lo, hi)
    )
    return pairs.select(
        "order_id", "poll_id", "offset_seconds", "status_code", "error_code",
        window_conditional_count(["order_id"], F.lit(True)).alias("order_polls"),
        window_distinct_values(["order_id"], F.col("status_code")).alias("order_status_codes"),
    )


# ---------------------------------------------------------------------------
# Nearest polls and connectivity status


def _with_nearest_polls(orders: DataFrame, polls: DataFrame) -> DataFrame:
    """Prepared orders plus ``_prev`` and ``_next`` structs holding the poll second:
    the latest poll at or before the order's second and the earliest after it,
    both found in one as-of pass."""
    return asof_lookups(
        orders, polls.select("device_id", _POLL_SEC), ["device_id"], _ORDER_SEC, _POLL_SEC,
        [_POLL_SEC], lookups=[("_prev", "backward", True), ("_next", "forward", False)],
        many_events=True,
    )


def nearest_polls(dispatch_orders: DataFrame, polling: DataFrame) -> DataFrame:
    """Per dispatched order, the device's latest poll at offset <= 0 and its
    earliest poll at offset > 0, over unbounded time, with their offsets."""
    anchors = dispatched_orders(dispatch_orders).select("order_id", "device_id", _ORDER_SEC)
    joined = _with_nearest_polls(anchors, timed_polls(polling))
    prev, nxt = F.col(f"_prev.{_POLL_SEC}"), F.col(f"_next.{_POLL_SEC}")
    order_sec = F.col(_ORDER_SEC)
    return joined.select(
        "order_id",
        from_epoch_seconds(prev).alias("preceding_poll_time"),
        (prev - order_sec).alias("preceding_offset"),
        from_epoch_seconds(nxt).alias("following_poll_time"),
        (nxt - order_sec).alias("following_offset"),
    )


def status_changes(connectivity: DataFrame) -> DataFrame:
    """Status rows that can be the last known status: device, time and status present."""
    return connectivity.where(
        F.col("device_id").isNotNull()
        & F.col("conn_status_creation_time").isNotNull()
        & F.col("status").isNotNull()
    ).withColumn("_status_sec", epoch_seconds("conn_status_creation_time"))


def _with_status(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Prepared orders plus a ``_conn`` struct: the latest status strictly before
    the order's second, ties by full time then greatest id."""
    events = statuses.select(
        "device_id", "_status_sec", "conn_status_creation_time", "id", "status"
    )
    return asof_join(
        orders, events, ["device_id"], _ORDER_SEC, "_status_sec", ["status", "_status_sec"],
        direction="backward", inclusive=False,
        tie_breakers=["conn_status_creation_time", "id"], name="_conn",
    )


def connectivity_at_order(dispatch_orders: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Per dispatched order, the device's most recent status strictly before it,
    the time it changed to it (cut to the second) and that time's offset."""
    anchors = dispatched_orders(dispatch_orders).select("order_id", "device_id", _ORDER_SEC)
    joined = _with_status(anchors, status_changes(connectivity))
    sec = F.col("_conn._status_sec")
    return joined.select(
        "order_id",
        F.col("_conn.status").alias("conn_status"),
        from_epoch_seconds(sec).alias("conn_status_time"),
        (sec - F.col(_ORDER_SEC)).alias("conn_status_offset"),
    )


# ---------------------------------------------------------------------------
# The report


def report_columns(periods: Sequence[int] = REPORT_PERIODS) -> list[str]:
    return [
        "order_id", "device_id", "order_creation_time",
        *_metric_columns(windows_for(periods)),
        "preceding_poll_time", "following_poll_time", "conn_status", "conn_status_time",
    ]


def order_connectivity_report(
    dispatch_orders: DataFrame,
    polling: DataFrame,
    connectivity: DataFrame,
    periods: Sequence[int] = REPORT_PERIODS,
) -> DataFrame:
    """One row per order dispatched to a device: nine poll metrics per window,
    the nearest polls either side and the last status before the order.

    The window metrics and the two as-of lookups each start from the same
    de-duplicated orders and end keyed by ``order_id``; the final joins are
    between order-sized tables, two of them already partitioned by order.
    """
    windows = windows_for(periods)
    orders = dispatched_orders(dispatch_orders)
    anchors = orders.select("order_id", "device_id", _ORDER_SEC)
    polls = timed_polls(polling)
    metrics = window_metrics(all_window_code_counts(orders, polls, windows), windows)
    near = _with_nearest_polls(anchors, polls).select("order_id", "_prev", "_next")
    status = _with_status(anchors, status_changes(connectivity)).select("order_id", "_conn")
    joined = (
        orders.join(metrics, "order_id", "left")
        .join(near, "order_id", "left")
        .join(status, "order_id", "left")
    )
    return joined.select(
        "order_id",
        "device_id",
        "order_creation_time",
        *_fill_empty_windows(joined, windows),
        from_epoch_seconds(F.col(f"_prev.{_POLL_SEC}")).alias("preceding_poll_time"),
        from_epoch_seconds(F.col(f"_next.{_POLL_SEC}")).alias("following_poll_time"),
        F.col("_conn.status").alias("conn_status"),
        from_epoch_seconds(F.col("_conn._status_sec")).alias("conn_status_time"),
    )


def order_poll_health(
    dispatch_orders: DataFrame,
    polling: DataFrame,
    connectivity: DataFrame,
    periods: Sequence[int] = REPORT_PERIODS,
) -> DataFrame:
    """The report's counting columns only: per dispatched order, ``polls``,
    ``ok`` and ``no_error`` for every window, and ``conn_status``.

    The same values as :func:`order_connectivity_report`, for jobs that
    aggregate over orders: the pairs collapse to three counts per window in
    the join's own stage (no per-code rows or text), and the nearest-poll
    lookup, which such jobs do not read, is not run.
    """
    windows = windows_for(periods)
    orders = dispatched_orders(dispatch_orders)
    lo, hi = _span(windows)
    pairs = order_poll_counts(orders, timed_polls(polling), lo, hi)
    off, status, error = F.col("offset_seconds"), F.col("status_code"), F.col("error_code")
    counts = pairs.groupBy("order_id").agg(
        *[polls_if(w.contains(off)).alias(f"polls_{w.label}") for w in windows],
        *[polls_if(w.contains(off) & (status == OK_STATUS)).alias(f"ok_{w.label}") for w in windows],
        *[polls_if(w.contains(off) & error.isNull()).alias(f"no_error_{w.label}") for w in windows],
    )
    with_status = _with_status(orders, status_changes(connectivity))
    joined = with_status.join(counts, "order_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "order_id",
        "device_id",
        "order_creation_time",
        *[
            F.coalesce(joined[f"{m}_{w.label}"], zero).alias(f"{m}_{w.label}")
            for w in windows
            for m in ("polls", "ok", "no_error")
        ],
        F.col("_conn.status").alias("conn_status"),
    )


# ---------------------------------------------------------------------------
# Offsets over unbounded time and the legacy report's figures


def order_poll_offset_extremes(dispatch_orders: DataFrame, polling: DataFrame) -> DataFrame:
    """Per dispatched order: the device's polls at any time, how many were OK,
    the smallest offset overall, the smallest below 0 and the smallest above 0.

    Counts and the earliest poll are per device, so they come from one
    aggregate over polls joined to orders by device -- no order-poll pairs.
    The smallest positive offset is the forward as-of match.
    """
    orders = dispatched_orders(dispatch_orders)
    polls = timed_polls(polling)
    per_device = (
        distinct_records(polls.select("id", "device_id", "status_code", _POLL_SEC), "id")
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("status_code") == OK_STATUS).alias("_ok"),
            F.min(_POLL_SEC).alias("_first_sec"),
        )
    )
    nxt = asof_join(
        orders, polls.select("device_id", _POLL_SEC), ["device_id"], _ORDER_SEC, _POLL_SEC,
        [_POLL_SEC], direction="forward", inclusive=False, name="_next", many_events=True,
    )
    joined = nxt.join(per_device, "device_id", "left")
    timed = F.col(_ORDER_SEC).isNotNull()
    earliest = F.col("_first_sec") - F.col(_ORDER_SEC)
    zero = F.lit(0).cast("long")
    return joined.select(
        "order_id",
        F.when(timed, F.coalesce("_n", zero)).otherwise(zero).alias("total_polls"),
        F.when(timed, F.coalesce("_ok", zero)).otherwise(zero).alias("ok_polls"),
        earliest.alias("earliest_offset"),
        F.when(earliest < 0, earliest).alias("earliest_before_offset"),
        (F.col(f"_next.{_POLL_SEC}") - F.col(_ORDER_SEC)).alias("first_after_offset"),
    )


def legacy_overcount_poll_counts(
    dispatch_orders: DataFrame,
    polling: DataFrame,
    connectivity: DataFrame,
    periods: Sequence[int] = REPORT_PERIODS,
) -> DataFrame:
    """The poll and OK counts of the legacy report.

    The legacy report joined every order row to every poll and every status
    row of the device before counting, so each count is (order rows) x (device status
    rows) x (polls in the window).  The same numbers come out of per-key
    counts multiplied together, without building that product.  Only orders
    whose device has a timed poll and a status row appear.
    """
    windows = windows_for(periods)
    lo, hi = _span(windows)
    raw_orders = dispatch_orders.where(F.col("device_id").isNotNull())
    orders = raw_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("device_id").alias("device_id"),
        F.first("order_creation_time").alias("order_creation_time"),
    ).withColumn(_ORDER_SEC, epoch_seconds("order_creation_time"))
    polls = timed_polls(polling)
    status_rows = (
        connectivity.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("_statuses"))
    )
    polled = polls.select("device_id").distinct()
    pairs = order_poll_counts(orders, polls, lo, hi, distinct_polls=False)
    off, ok = F.col("offset_seconds"), F.col("status_code") == OK_STATUS
    counts = pairs.groupBy("order_id").agg(
        *[polls_if(w.contains(off)).alias(f"_p_{w.label}") for w in windows],
        *[polls_if(w.contains(off) & ok).alias(f"_k_{w.label}") for w in windows],
    )
    base = orders.join(polled, "device_id", "left_semi").join(status_rows, "device_id")
    joined = base.join(counts, "order_id", "left")
    factor = F.col("_rows") * F.col("_statuses")
    zero = F.lit(0).cast("long")
    return joined.select(
        "order_id",
        *[(factor * F.coalesce(f"_p_{w.label}", zero)).alias(f"polls_{w.label}") for w in windows],
        *[(factor * F.coalesce(f"_k_{w.label}", zero)).alias(f"ok_{w.label}") for w in windows],
    )


#: Column names of the legacy 19-column export, per window label.
LEGACY_WINDOW_NAMES = {"before_180s": "3m_beforeOCT", "after_180s": "3m_afterOCT",
                       "before_3600s": "1h_beforeOCT"}


def legacy_connectivity_report(
    dispatch_orders: DataFrame, polling: DataFrame, connectivity: DataFrame
) -> DataFrame:
    """The legacy 19-column report, to reconcile with its exports.

    Reproduced on purpose: poll and OK counts multiplied by the device's
    status rows; distinct code counts per window; the device's *earliest*
    poll reported as the preceding one; the earliest status before the order
    reported as the most recent, with that row's status; and only orders
    whose device has a timed poll and a status before the order.
    """
    windows = windows_for(REPORT_PERIODS)
    lo, hi = _span(windows)
    counts = legacy_overcount_poll_counts(dispatch_orders, polling, connectivity)
    orders = dispatched_orders(dispatch_orders)
    polls = timed_polls(polling)
    pairs = order_poll_counts(orders, polls, lo, hi, distinct_polls=False)
    off = F.col("offset_seconds")
    kinds = pairs.groupBy("order_id").agg(
        *[
            F.count_distinct(F.when(w.contains(off), F.col("status_code"))).alias(f"_st_{w.label}")
            for w in windows
        ],
        *[
            F.count_distinct(F.when(w.contains(off), F.col("error_code"))).alias(f"_er_{w.label}")
            for w in windows
        ],
    )
    first_poll = polls.groupBy("device_id").agg(F.min(_POLL_SEC).alias("_first_poll"))
    statuses = connectivity.where(
        F.col("device_id").isNotNull() & F.col("conn_status_creation_time").isNotNull()
    ).withColumn("_status_sec", epoch_seconds("conn_status_creation_time"))
    first_status = statuses.groupBy("device_id").agg(
        F.min_by(F.struct("_status_sec", "status"), F.struct("conn_status_creation_time", "id"))
        .alias("_first_status")
    )
    nxt = asof_join(
        orders, polls.select("device_id", _POLL_SEC), ["device_id"], _ORDER_SEC, _POLL_SEC,
        [_POLL_SEC], direction="forward", inclusive=False, name="_next", many_events=True,
    )
    joined = (
        nxt.join(counts, "order_id")
        .join(first_poll, "device_id")
        .join(first_status, "device_id")
        .where(F.col("_first_status._status_sec") < F.col(_ORDER_SEC))
        .join(kinds, "order_id", "left")
    )
    zero = F.lit(0).cast("long")
    names = LEGACY_WINDOW_NAMES
    return joined.select(
        "order_id",
        "device_id",
        *[F.col(f"polls_{w.label}").alias(f"poll_events_{names[w.label]}") for w in windows],
        *[F.coalesce(f"_st_{w.label}", zero).alias(f"typesOf_status_codes_{names[w.label]}")
          for w in windows],
        *[F.coalesce(f"_er_{w.label}", zero).alias(f"typesOf_error_codes_{names[w.label]}")
          for w in windows],
        *[F.col(f"ok_{w.label}").alias(f"ok_responses_{names[w.label]}") for w in windows],
        "order_creation_time",
        from_epoch_seconds("_first_poll").alias("immed_preceding_polling_event_CT"),
        from_epoch_seconds(F.col(f"_next.{_POLL_SEC}")).alias("immed_following_polling_event_CT"),
        F.col("_first_status.status").alias("most_recent_conn_status"),
        from_epoch_seconds(F.col("_first_status._status_sec")).alias("most_recent_conn_status_time"),
    )
