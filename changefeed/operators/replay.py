"""Replay many micro-batches of changes through the time-guarded merge.

The merge of one batch touches each key independently, so the state a
sequence of batches leaves behind can be computed per key in one pass:

1. reduce every (key, batch) to its chosen change (newest event time, then
   greatest event id) -- a top-1 that Spark pre-aggregates before the shuffle,
   so a hot key ships one row per map task and batch;
2. collect each key's chosen changes, ordered by batch (at most one element
   per batch, so the array is bounded by the number of batches, not by the
   key's traffic);
3. fold them over the key's stored rows with the ``aggregate`` higher-order
   function, applying exactly the rule of :mod:`changefeed.operators.merge`.

The fold also counts every outcome and remembers the last accepted delete,
which the outcome and resurrection reports read.  Keys without changes and
null-key stored rows bypass the fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.operators.latest import latest_per_key
from changefeed.operators.merge import OUTCOMES
from changefeed.schemas import STATE_COLUMNS

_ROW_TYPE = (
    "struct<order_id:bigint,user_id:string,amount:bigint,status:string,"
    "event_time:timestamp,last_event_id:string,updated_at:timestamp>"
)
_COUNTERS = {
    "insert": "n_insert",
    "update": "n_update",
    "delete": "n_delete",
    "stale": "n_stale",
    "null_time": "n_null_time",
    "unknown_delete": "n_unknown_delete",
}


def _fold_expression(batch_type: str, steps: bool) -> str:
    """SQL text of the per-key fold over ``changes`` starting from ``stored``."""
    guard = "(r.event_time IS NOT NULL AND x.event_time IS NOT NULL AND x.event_time >= r.event_time)"
    new_row = (
        "named_struct('order_id', x.order_id, 'user_id', x.user_id, 'amount', x.amount, "
        "'status', x.status, 'event_time', x.event_time, 'last_event_id', x.event_id, "
        "'updated_at', x.stamp)"
    )
    empty = "size(acc.rows) = 0"
    rows = (
        f"CASE WHEN {empty} THEN (CASE WHEN x.is_delete THEN acc.rows ELSE array({new_row}) END) "
        f"ELSE filter(transform(acc.rows, r -> CASE WHEN {guard} THEN "
        f"(CASE WHEN x.is_delete THEN CAST(NULL AS {_ROW_TYPE}) ELSE {new_row} END) ELSE r END), "
        "r -> r IS NOT NULL) END"
    )
    counts = {
        "n_insert": f"CASE WHEN {empty} AND NOT x.is_delete THEN 1L ELSE 0L END",
        "n_unknown_delete": f"CASE WHEN {empty} AND x.is_delete THEN 1L ELSE 0L END",
        "n_update": f"CAST(size(filter(acc.rows, r -> {guard} AND NOT x.is_delete)) AS BIGINT)",
        "n_delete": f"CAST(size(filter(acc.rows, r -> {guard} AND x.is_delete)) AS BIGINT)",
        "n_stale": "CAST(size(filter(acc.rows, r -> r.event_time IS NOT NULL AND x.event_time IS NOT NULL "
        "AND x.event_time < r.event_time)) AS BIGINT)",
        "n_null_time": "CAST(size(filter(acc.rows, r -> r.event_time IS NULL OR x.event_time IS NULL)) AS BIGINT)",
    }
    deleted_now = f"(x.is_delete AND exists(acc.rows, r -> {guard}))"
    parts = [f"'rows', {rows}"]
    parts += [f"'{name}', acc.{name} + {expr}" for name, expr in counts.items()]
    parts.append(f"'deleted_batch', CASE WHEN {deleted_now} THEN x.batch ELSE acc.deleted_batch END")
    parts.append(f"'deleted_time', CASE WHEN {deleted_now} THEN x.event_time ELSE acc.deleted_time END")
    step_type = f"array<struct<batch:{batch_type},inserts:bigint,updates:bigint,deletes:bigint>>"
    if steps:
        applied = {f"{name}s": counts[f"n_{name}"] for name in ("insert", "update", "delete")}
        step = f"named_struct('batch', x.batch, {', '.join(f"'{name}', {n}" for name, n in applied.items())})"
        moved = f"{' + '.join(applied.values())} > 0"
        parts.append(f"'steps', CASE WHEN {moved} THEN concat(acc.steps, array({step})) ELSE acc.steps END")
    zero = (
        "named_struct('rows', stored, "
        + ", ".join(f"'{name}', 0L" for name in counts)
        + f", 'deleted_batch', CAST(NULL AS {batch_type}), 'deleted_time', CAST(NULL AS TIMESTAMP)"
        + (f", 'steps', CAST(array() AS {step_type}))" if steps else ")")
    )
    return f"aggregate(changes, {zero}, (acc, x) -> named_struct({', '.join(parts)}))"


def replay_trace(
    state: DataFrame | None,
    changes: DataFrame,
    batch_col: str,
    stamp: Column | None = None,
    steps: bool = False,
) -> DataFrame:
    """Per key: the fold result.

    ``changes`` has ``order_id, event_id, op, user_id, amount, status,
    event_time`` and ``batch_col`` (any orderable type); rows with a null key
    are ignored.  ``stamp`` is the ``updated_at`` written by each batch (a
    column of ``changes``, e.g. its ingest time); the default is query time.
    ``state`` may be None for an empty start.

    Returns ``order_id, result`` where ``result`` holds ``rows`` (the key's
    final stored rows), one counter per outcome, and ``deleted_batch`` /
    ``deleted_time`` of the last accepted delete.  With ``steps`` it also has an
    array of that name with ``batch``, ``inserts``, ``updates`` and ``deletes`` of each batch that had any.
    """
    batch_type = changes.schema[batch_col].dataType.simpleString()
    chosen = latest_per_key(changes.filter(F.col("order_id").isNotNull()), ["order_id", batch_col])
    element = F.struct(
        F.col(batch_col).alias("batch"),
        "event_id", "op", "order_id", "user_id", "amount", "status", "event_time",
        F.coalesce(F.col("op") == "d", F.lit(False)).alias("is_delete"),
        (F.current_timestamp() if stamp is None else stamp).cast("timestamp").alias("stamp"),
    )
    per_key = chosen.groupBy("order_id").agg(F.array_sort(F.collect_list(element)).alias("changes"))
    empty_rows = F.expr(f"CAST(array() AS array<{_ROW_TYPE}>)")
    if state is None:
        joined = per_key.withColumn("stored", empty_rows)
    else:
        stored = (
            state.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.collect_list(F.struct(*[F.col(c) for c in STATE_COLUMNS])).alias("stored"))
        )
        # Both sides are hash-partitioned on order_id by their aggregates, so
        # the full outer join adds no exchange of its own.
        joined = per_key.join(stored, "order_id", "full_outer").select(
            "order_id",
            F.coalesce(F.col("changes"), F.expr(f"CAST(array() AS {changes_type(per_key)})")).alias("changes"),
            F.coalesce(F.col("stored"), empty_rows).alias("stored"),
        )
    return joined.select("order_id", F.expr(_fold_expression(batch_type, steps)).alias("result"))


def changes_type(per_key: DataFrame) -> str:
    return per_key.schema["changes"].dataType.simpleString()


def replay_changes(
    state: DataFrame | None,
    changes: DataFrame,
    batch_col: str,
    stamp: Column | None = None,
) -> DataFrame:
    """Final state after applying ``changes`` batch by batch, in ``batch_col`` order.

    Equal to running the one-batch merge once per batch.  Stored rows whose key
    gets no change, null keys included, pass through unchanged.
    """
    trace = replay_trace(state, changes, batch_col, stamp)
    rows = trace.select(F.explode("result.rows").alias("r")).select("r.*").select(*STATE_COLUMNS)
    if state is None:
        return rows
    return rows.unionByName(state.filter(F.col("order_id").isNull()).select(*STATE_COLUMNS))


def outcome_totals(trace: DataFrame) -> DataFrame:
    """One row per outcome (always all six) with how many pairs had it."""
    sums = trace.agg(*[F.sum(f"result.{_COUNTERS[o]}").alias(o) for o in OUTCOMES])
    stack = ", ".join(f"'{o}', coalesce(`{o}`, 0L)" for o in OUTCOMES)
    return sums.select(F.expr(f"stack({len(OUTCOMES)}, {stack}) AS (outcome, changes)"))
