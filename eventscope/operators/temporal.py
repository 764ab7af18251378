"""Temporal joins that Spark has no operator for: interval join and as-of join.

Both are written with Spark's own equi-joins, aggregates and window
functions.  Neither partitions by the join key alone: a device that sends a
third of all polls would otherwise land in one task.  Instead, time is cut
into fixed buckets and the key plus the bucket is the unit of parallelism,
so the largest task is bounded by one key's events in one bucket.

Times are compared as numbers (typically whole epoch seconds, see
:func:`eventscope.functions.time.epoch_seconds`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.operators.partitions import partition_by


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def interval_join(
    anchors: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    anchor_key: str,
    event_key: str,
    lo: int,
    hi: int,
    dedup_on: Sequence[str] = (),
    bucket_width: int | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Pair every anchor with the events of the same ``by`` key whose offset
    ``event_key - anchor_key`` lies in ``[lo, hi]`` (both ends included).

    The join is an equi-join on ``by`` plus a time bucket of width
    ``bucket_width`` (default: the interval's length).  Each event has one
    bucket; each anchor is repeated for the one or two buckets its interval
    touches, so no pair is produced twice and every task holds one key's
    events of one bucket, however busy the key.

    ``dedup_on`` names columns that identify an event (e.g. a record id whose
    repeats are re-deliveries, and so whole-row copies).  Repeats are removed
    after the events are partitioned by ``by`` and bucket -- the same
    partitioning the join needs -- so de-duplication costs no extra shuffle.

    With ``count_as``, events that are equal apart from their ``dedup_on``
    columns are paired as one, and a column of that name tells how many they
    are; the ``dedup_on`` columns are left out.  An anchor then meets no more
    rows than there are different events in its interval, however many a busy
    key has.

    Rows whose ``by`` columns or key are NULL match nothing.  The result has
    the anchor columns, then the event columns other than ``by``; it is an
    inner join, so anchors without a match do not appear.
    """
    if hi < lo:
        raise ValueError("interval_join needs lo <= hi")
    by = list(by)
    width = int(bucket_width or max(hi - lo, 1))
    bucket = "_ij_bucket"
    ev = events.where(_not_null(by + [event_key])).withColumn(
        bucket, F.floor(F.col(event_key) / F.lit(width))
    )
    ev = partition_by(ev, *by, bucket)
    if dedup_on:
        # Whole-row distinct: every column is a grouping key, so this is a
        # hash aggregate that the (key, bucket) partitioning already satisfies.
        ev = ev.distinct()
    event_cols = [c for c in events.columns if c not in by]
    if count_as:
        event_cols = [c for c in event_cols if c not in dedup_on]
        ev = ev.groupBy(*by, bucket, *event_cols).agg(F.count(F.lit(1)).alias(count_as))
        event_cols.append(count_as)
    an = anchors.where(_not_null(by + [anchor_key])).withColumn(
        bucket,
        F.explode(
            F.sequence(
                F.floor((F.col(anchor_key) + F.lit(lo)) / F.lit(width)),
                F.floor((F.col(anchor_key) + F.lit(hi)) / F.lit(width)),
            )
        ),
    )
    # Aliases keep the two sides apart even when both derive from one table.
    def a(c):
        return F.col(f"_ij_a.`{c}`")

    def e(c):
        return F.col(f"_ij_e.`{c}`")

    joined = an.alias("_ij_a").join(
        ev.alias("_ij_e"),
        on=[a(c) == e(c) for c in by + [bucket]]
        + [(e(event_key) - a(anchor_key)).between(lo, hi)],
        how="inner",
    )
    return joined.select(*[a(c) for c in anchors.columns], *[e(c) for c in event_cols])


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    point_key: str,
    start_key: str,
    end_key: str,
    bucket_width: int,
    dedup_on: Sequence[str] = (),
    keep_empty_ranges: bool = False,
) -> DataFrame:
    """Pair every point with the ranges of the same ``by`` key that hold it:
    ``start <= point < end``.  A NULL end is an open range holding every
    later point.

    With ``keep_empty_ranges`` every range also appears at least once: a
    range that holds no point in one of its buckets gives a row with NULL
    point columns for that bucket (aggregate per range to count its points).

    Each range is repeated for every bucket of width ``bucket_width`` it
    touches and joined to the points of those buckets on (key, bucket), so
    a busy key's points are spread over its buckets and a point is only
    compared with ranges that overlap its own bucket.  Open ranges are cut
    at the greatest point key (one aggregate over the points' key column).
    ``dedup_on`` removes repeated points (whole-row copies sharing those
    columns) after the points are partitioned by key and bucket, as
    :func:`interval_join` does.

    Result: the point columns, then the range columns other than ``by``.
    """
    by = list(by)
    bucket = "_rj_bucket"
    width = F.lit(int(bucket_width))
    valid = points.where(_not_null(by + [point_key]))
    # Read straight from the points' scan, before any shuffle.
    top = valid.agg(F.max(point_key).alias("m")).first()["m"]
    pts = valid.withColumn(bucket, F.floor(F.col(point_key) / width))
    if dedup_on:
        pts = partition_by(pts, *by, bucket).distinct()
    rng = ranges.where(_not_null(by + [start_key]))
    last = F.coalesce(F.col(end_key), F.lit(top if top is not None else 0))
    if keep_empty_ranges:
        # A range that can hold no point still keeps its first bucket.
        last = F.greatest(last, F.col(start_key))
    else:
        rng = rng.where(last >= F.col(start_key))
    rng = rng.withColumn(
        bucket,
        F.explode(F.sequence(F.floor(F.col(start_key) / width), F.floor(last / width))),
    )

    def p(c):
        return F.col(f"_rj_p.`{c}`")

    def r(c):
        return F.col(f"_rj_r.`{c}`")

    cond = [p(c) == r(c) for c in by + [bucket]] + [
        r(start_key) <= p(point_key), r(end_key).isNull() | (p(point_key) < r(end_key))
    ]
    range_cols = [c for c in ranges.columns if c not in by]
    if keep_empty_ranges:
        joined = rng.alias("_rj_r").join(pts.alias("_rj_p"), on=cond, how="left")
        return joined.select(
            *[r(c) if c in by else p(c) for c in points.columns], *[r(c) for c in range_cols]
        )
    joined = pts.alias("_rj_p").join(rng.alias("_rj_r"), on=cond, how="inner")
    return joined.select(*[p(c) for c in points.columns], *[r(c) for c in range_cols])


def asof_join(
    anchors: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    anchor_key: str,
    event_key: str,
    payload: Sequence[str],
    direction: str = "backward",
    inclusive: bool = True,
    tie_breakers: Sequence[str] = (),
    bucket_width: int = 3600,
    name: str = "match",
    anchor_tie_breakers: Sequence[str] = (),
    many_events: bool = False,
) -> DataFrame:
    """Attach to each anchor the nearest event of the same ``by`` key.

    ``direction="backward"`` takes the latest event with
    ``event_key <= anchor_key`` (``<`` when ``inclusive`` is false); events
    with the same key are ordered by ``tie_breakers`` and the greatest wins.
    ``direction="forward"`` takes the earliest event with
    ``event_key >= anchor_key`` (``>`` when strict); among equal keys the
    smallest ``tie_breakers`` wins.

    With ``anchor_tie_breakers`` (anchor columns matching ``tie_breakers``)
    the comparison is on the whole ordering ``(key, *tie_breakers)``: a
    strict backward match is then the event just before the anchor in that
    order, even at an equal key -- the "previous row" of a sequence when
    anchors and events are the same rows.

    The result is every anchor row, unchanged, plus a struct column ``name``
    holding the event's ``payload`` columns, NULL when nothing qualifies
    (also for anchors with a NULL key or ``by`` value).

    Plan: events and anchors are unioned and scanned in time order inside
    each (key, time bucket) group; a running ``last(ignorenulls)`` gives the
    match within the anchor's own bucket.  Anchors with no match there take
    the last event of the nearest earlier (later, going forward) bucket,
    found by a second scan over one summary row per (key, bucket).  Both
    scans use frames that end at the current row, so each is one sort; the
    widest group is one key's events in one bucket, or one key's buckets.
    """
    return asof_lookups(
        anchors, events, by, anchor_key, event_key, payload,
        lookups=[(name, direction, inclusive)],
        tie_breakers=tie_breakers, bucket_width=bucket_width,
        anchor_tie_breakers=anchor_tie_breakers, many_events=many_events,
    )


def asof_lookups(
    anchors: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    anchor_key: str,
    event_key: str,
    payload: Sequence[str],
    lookups: Sequence[tuple[str, str, bool]],
    tie_breakers: Sequence[str] = (),
    bucket_width: int = 3600,
    anchor_tie_breakers: Sequence[str] = (),
    many_events: bool = False,
) -> DataFrame:
    """Several as-of lookups of one event table in one pass.

    ``lookups`` holds ``(name, direction, inclusive)`` triples, each with the
    meaning of :func:`asof_join`; every lookup adds its struct column.  All
    lookups share one union of anchors and events and one shuffle by (key,
    bucket); each direction adds only a sort over the same partitions.  The
    nearest poll before *and* after an order costs one as-of, not two.

    ``many_events`` counts the events first, to scan them in enough tasks; it
    is meant for events read from storage, which are quick to count.
    """
    for _, direction, _ in lookups:
        if direction not in ("backward", "forward"):
            raise ValueError("direction must be 'backward' or 'forward'")
    if anchor_tie_breakers and len(anchor_tie_breakers) != len(tie_breakers):
        raise ValueError("anchor_tie_breakers must match tie_breakers")
    by = list(by)
    ties = [f"_aj_t{i}" for i in range(len(tie_breakers))]
    anchor_struct = F.struct(*[F.col(c) for c in anchors.columns])
    payload_struct = F.struct(*[F.col(c) for c in payload])
    payload_type = events.select(payload_struct.alias("p")).schema["p"].dataType
    anchor_type = anchors.select(anchor_struct.alias("a")).schema["a"].dataType
    width = F.lit(int(bucket_width))

    # Within one key value the side that sorts first wins ties of equal key:
    # an inclusive match must see the event before the anchor.  Each lookup
    # gets its own side column.
    sides = [f"_aj_s{i}" for i in range(len(lookups))]

    def side_values(is_event: bool):
        return [
            F.lit((0 if is_event else 1) if inclusive else (1 if is_event else 0)).alias(s)
            for s, (_, _, inclusive) in zip(sides, lookups)
        ]

    ev = events.where(_not_null(by + [event_key])).select(
        *by,
        F.col(event_key).cast("long").alias("_aj_k"),
        F.floor(F.col(event_key) / width).alias("_aj_b"),
        *side_values(True),
        *[F.col(t).alias(a) for t, a in zip(tie_breakers, ties)],
        payload_struct.alias("_aj_p"),
        F.lit(None).cast(anchor_type).alias("_aj_a"),
    )
    tie_types = {f.name: f.dataType for f in ev.schema.fields if f.name in ties}
    valid = _not_null(by + [anchor_key])
    an = anchors.where(valid).select(
        *by,
        F.col(anchor_key).cast("long").alias("_aj_k"),
        F.floor(F.col(anchor_key) / width).alias("_aj_b"),
        *side_values(False),
        *[
            (F.col(a).cast(tie_types[t]) if anchor_tie_breakers else F.lit(None).cast(tie_types[t]))
            .alias(t)
            for t, a in zip(ties, list(anchor_tie_breakers) or ties)
        ],
        F.lit(None).cast(payload_type).alias("_aj_p"),
        anchor_struct.alias("_aj_a"),
    )

    scanned = ev.unionByName(an)
    if many_events:
        scanned = partition_by(scanned, *by, "_aj_b", counted=ev)
    for (name, direction, _), side in zip(lookups, sides):
        backward = direction == "backward"
        key_order = F.col("_aj_k").asc() if backward else F.col("_aj_k").desc()
        tie_order = [F.col(t).asc() if backward else F.col(t).desc() for t in ties]
        if anchor_tie_breakers:
            ordering = [key_order, *tie_order, F.col(side).asc()]
        else:
            ordering = [key_order, F.col(side).asc(), *tie_order]
        in_bucket = (
            Window.partitionBy(*by, "_aj_b")
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        scanned = scanned.withColumn(f"_aj_in_{name}", F.last("_aj_p", ignorenulls=True).over(in_bucket))
    scanned = scanned.where(F.col("_aj_a").isNotNull()).select(
        *by, "_aj_b", "_aj_a", *[f"_aj_in_{name}" for name, _, _ in lookups]
    )

    # One row per (key, bucket) holding the bucket's extreme events.  When the
    # payload is the key itself a plain max/min suffices, which Spark runs as
    # a hash aggregate; otherwise max_by/min_by carry the payload.
    key_only = list(payload) == [event_key] and not ties
    if key_only:
        summary = ev.groupBy(*by, "_aj_b").agg(
            *[(F.max if d == "backward" else F.min)("_aj_k").alias(f"_aj_m_{name}")
              for name, d, _ in lookups]
        ).select(
            *by, "_aj_b",
            *[F.struct(F.col(f"_aj_m_{name}").alias(event_key)).cast(payload_type)
              .alias(f"_aj_x_{name}") for name, _, _ in lookups],
        )
    else:
        order_key = F.struct("_aj_k", *ties)
        summary = ev.groupBy(*by, "_aj_b").agg(
            *[
                (F.max_by if direction == "backward" else F.min_by)("_aj_p", order_key).alias(
                    f"_aj_x_{name}"
                )
                for name, direction, _ in lookups
            ]
        )
    summary = summary.withColumn("_aj_kind", F.lit(1))
    anchor_buckets = an.select(*by, "_aj_b").distinct().select(
        *by, "_aj_b",
        *[F.lit(None).cast(payload_type).alias(f"_aj_x_{name}") for name, _, _ in lookups],
        F.lit(0).alias("_aj_kind"),
    )
    carried = summary.unionByName(anchor_buckets)
    for name, direction, _ in lookups:
        bucket_order = F.col("_aj_b").asc() if direction == "backward" else F.col("_aj_b").desc()
        across = (
            Window.partitionBy(*by)
            .orderBy(bucket_order, F.col("_aj_kind").asc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        carried = carried.withColumn(
            f"_aj_c_{name}", F.last(f"_aj_x_{name}", ignorenulls=True).over(across)
        )
    carried = carried.where(F.col("_aj_kind") == 0).select(
        *by, "_aj_b", *[f"_aj_c_{name}" for name, _, _ in lookups]
    )

    matched = scanned.join(carried, on=[*by, "_aj_b"], how="left").select(
        "_aj_a.*",
        *[
            F.coalesce(f"_aj_in_{name}", f"_aj_c_{name}").alias(name)
            for name, _, _ in lookups
        ],
    )
    unmatched = anchors.where(~valid)
    for name, _, _ in lookups:
        unmatched = unmatched.withColumn(name, F.lit(None).cast(payload_type))
    return matched.unionByName(unmatched)


def assign_sessions(
    rows: DataFrame,
    by: Sequence[str],
    key: str,
    gap: int | float,
    bucket_width: int,
    name: str = "_session",
) -> DataFrame:
    """Split each ``by`` group's rows into sessions at silences longer than ``gap``.

    A session starts at every distinct ``key`` value more than ``gap`` after
    the group's previous distinct value (and at the group's first value);
    rows sharing a value belong together.  Every row with non-NULL ``by`` and
    ``key`` gets column ``name``: the key value of its session's start, which
    identifies the session within the group.  Other rows are dropped.

    Both steps -- the previous distinct value, and the latest start at or
    before each row -- are as-of lookups, so a busy group is scanned in
    (group, bucket) pieces of width ``bucket_width``, never in one task.
    """
    by = list(by)
    valid = rows.where(_not_null(by + [key]))
    values = valid.select(*by, F.col(key).alias("_as_k")).distinct()
    prev = asof_join(
        values, values, by, "_as_k", "_as_k", ["_as_k"],
        direction="backward", inclusive=False, bucket_width=bucket_width, name="_as_prev",
    )
    starts = prev.where(
        F.col("_as_prev").isNull() | (F.col("_as_k") - F.col("_as_prev._as_k") > F.lit(gap))
    ).select(*by, "_as_k")
    located = asof_join(
        valid, starts, by, key, "_as_k", ["_as_k"],
        direction="backward", inclusive=True, bucket_width=bucket_width, name="_as_start",
    )
    return located.withColumn(name, F.col("_as_start._as_k")).drop("_as_start")
