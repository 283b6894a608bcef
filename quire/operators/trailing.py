"""Per-event trailing-window count and mean.

For every event at time ``t`` the frame is every event with the same key and a
time in ``[t - span, t]`` (both ends included, ties at ``t`` included).

A bounded ``RANGE`` frame makes Spark re-aggregate the frame as it slides,
which is quadratic on a hot key. Instead this is a sweep line: each event
*enters* at ``t`` with weight +1 (and +value) and *leaves* at
``t + span + 1µs`` with weight -1 (and -value). A running sum in time order,
taken over an ``UNBOUNDED PRECEDING .. CURRENT ROW`` range frame (which Spark
evaluates incrementally and which includes ties), then equals the frame's
count and sum at every event.

Events are shuffled by key once, as they are; their exits are added where they arrive.

So that one hot key never lands in a single task, the sweep of a busy key (see
``operators.busy``) runs per ``(key, time bucket)``. Its exits fall into other buckets than
its events, so they are shuffled too, without the events' other columns. Each
bucket is seeded with one extra row carrying the totals of all earlier buckets of the
key, computed from a small per-bucket aggregate. No join back to the events is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.columns import MICROS_PER_DAY, floor_div, micros
from quire.operators.busy import BUSY, BUSY_ROWS, find_busy

_T, _B, _W, _S, _CUT, _STEP, _SEED = ("_sweep_t", "_sweep_b", "_sweep_w", "_sweep_s", "_sweep_cut", "_sweep_step",
                                      "_sweep_seed")
NO_BUCKET = -(1 << 62)


def trailing_count_mean(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    span_micros: int,
    count_col: str,
    mean_col: str,
    bucket_micros: int | None = MICROS_PER_DAY,
) -> DataFrame:
    """Add ``count_col`` (non-NULL values in the frame) and ``mean_col`` (their
    mean, NULL when the count is 0) to every event with a non-NULL time.

    Events with a NULL time are dropped. Repeated events are kept and each is
    counted. ``keys`` may be empty (one global frame) and NULL keys form one
    group. ``bucket_micros=None`` sweeps each key in one partition.
    """
    return trailing_windows(events, keys, time_col, value_col, [(span_micros, count_col, mean_col)],
                            bucket_micros)


def mean_of_total(count_col: str, total_col: str) -> Column:
    """The mean of a frame from its count and total; NULL when the count is 0."""
    return F.when(F.col(count_col) > 0, F.col(total_col).cast("double") / F.col(count_col))


def trailing_windows(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    windows: Sequence[tuple[int, str, str]],
    bucket_micros: int | None = MICROS_PER_DAY,
    busy_rows: int = BUSY_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`trailing_count_mean` for several frame lengths at once:
    ``windows`` lists ``(span_micros, count_col, mean_col)``. The other arguments are those of
    :func:`trailing_totals`."""
    out = trailing_totals(events, keys, time_col, value_col, windows, bucket_micros, busy_rows, counted)
    return out.withColumns({mean_col: mean_of_total(count_col, mean_col) for _span, count_col, mean_col in windows})


def trailing_totals(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    windows: Sequence[tuple[int, str, str]],
    bucket_micros: int | None = MICROS_PER_DAY,
    busy_rows: int = BUSY_ROWS,
    counted: DataFrame | None = None,
    attached: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add the count and the total of each frame: ``windows`` lists ``(span_micros, count_col,
    total_col)``. Totals stay small whole numbers for whole values, which shuffle better than means.

    All lengths share one sweep (one shuffle); each adds its own exit rows and running sums. Keys
    with more than ``busy_rows`` events are swept in time buckets.

    ``counted`` may hold the same keys, times and values as ``events`` at less cost, if
    ``events`` are the result of earlier work: busy keys and seeds are then found from it.
    ``attached`` frames have one row per key at most, which is joined to the key's events where the
    sweep has brought these together.
    """
    keys = list(keys)
    value_type = events.schema[value_col].dataType
    integral = isinstance(value_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    sum_type = "long" if integral else "double"
    n_cols = [f"{_W}{i}" for i in range(len(windows))]
    s_cols = [f"{_S}{i}" for i in range(len(windows))]
    weights = n_cols + s_cols
    timed = F.col(time_col).isNotNull()
    base = events.where(timed)
    facts = base if counted is None else counted.where(timed)
    busy = None if bucket_micros is None else find_busy(facts, keys, busy_rows)

    # Step 0 is the event itself, step i its exit from the i-th window, step -1 a seed.
    steps = F.array(*[F.lit(i) for i in range(len(windows) + 1)])

    def time_at(step: Column) -> Column:
        at = micros(time_col)
        for i, (span, _count, _total) in enumerate(windows):
            at = F.when(step == i + 1, micros(time_col) + F.lit(span + 1)).otherwise(at)
        return at

    def changes(step: Column) -> dict[str, Column]:
        weight = F.col(value_col).isNotNull().cast("long")
        amount = F.coalesce(F.col(value_col).cast(sum_type), F.lit(0).cast(sum_type))
        return {name: F.when(step == 0, change).when(step == i + 1, -change).otherwise(F.lit(0).cast(kind))
                for i in range(len(windows)) for name, change, kind in ((n_cols[i], weight, "long"), (s_cols[i], amount, sum_type))}

    part, step = keys, F.col(_STEP)
    at, change = time_at(step), changes(step)
    if busy is None:
        rows = (base.repartition(*keys) if keys else base).withColumn(_STEP, F.explode(steps))
    else:
        part = keys + [_B]

        def in_buckets(rows: DataFrame) -> DataFrame:
            """Rows of busy keys once for each bucket in which they change the sums."""
            cut = busy.mark(rows).withColumn(_CUT, F.explode(F.when(F.col(BUSY), steps).otherwise(F.array(F.lit(0)))))
            bucket = F.when(F.col(BUSY), floor_div(time_at(F.col(_CUT)), bucket_micros)).otherwise(F.lit(NO_BUCKET))
            return cut.withColumn(_B, bucket).drop(BUSY)

        totals = (in_buckets(busy.only(facts.select(*keys, time_col, value_col))).groupBy(*part)
                  .agg(*[F.sum(c).alias(name) for name, c in changes(F.col(_CUT)).items()]))
        earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
        seeds = (totals.select(*part, *[F.sum(c).over(earlier).alias(c) for c in weights])
                 .where(F.col(n_cols[0]).isNotNull())
                 .select(*part, F.lit(-1).alias(_CUT), F.struct(*weights).alias(_SEED)))
        needed = {*keys, time_col, value_col}
        cut = in_buckets(base)
        rows = cut.select(*[F.col(c) if c in needed else F.when(F.col(_CUT) == 0, F.col(c)).alias(c) for c in events.columns], _B, _CUT)
        rows = rows.unionByName(seeds, allowMissingColumns=True).repartition(*part)
        rows = rows.withColumn(_STEP, F.explode(F.when(F.col(_B) == NO_BUCKET, steps).otherwise(F.array(_CUT))))
        at = F.when(step == -1, F.col(_B) * F.lit(bucket_micros) - F.lit(1)).otherwise(at)
        change = {c: F.when(step == -1, F.col(_SEED)[c]).otherwise(e) for c, e in change.items()}

    sweep = rows.select(*part, *[F.when(step == 0, F.col(c)).alias(c) for c in events.columns if c not in keys], _STEP,
                        at.alias(_T), *[e.alias(c) for c, e in change.items()])
    running = Window.partitionBy(*part).orderBy(_T).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = sweep.withColumns({c: F.sum(c).over(running) for c in weights}).where(step == 0)
    columns = [F.col(c) for c in events.columns]
    for frame in attached:
        new = [c for c in frame.columns if c not in keys]
        columns += [F.col(c) for c in new]
        if busy is None or busy.listed is None:
            out = out.join(frame, keys, "left")
            continue
        # Rows of busy keys are spread over their buckets; their few attached rows go to every task.
        spread = busy.only(frame).select(*keys, *[F.col(c).alias(f"_busy_{c}") for c in new])
        out = out.join(frame.withColumn(_B, F.lit(NO_BUCKET)), part, "left").join(F.broadcast(spread), keys, "left")
        out = out.withColumns({c: F.coalesce(c, f"_busy_{c}") for c in new}).drop(*[f"_busy_{c}" for c in new])
    return out.select(*columns, *[F.col(c).alias(name) for i, (_span, count_col, total_col) in enumerate(windows)
                                  for c, name in ((n_cols[i], count_col), (s_cols[i], total_col))])
