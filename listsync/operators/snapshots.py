"""Bringing a snapshot of the target list up to date from what was written to
the list since: a series of increments, or the log of delivered requests.

Receivers are identified by group and e-mail, both compared verbatim. Both
functions aggregate partially before their shuffle, so a receiver written or
requested a huge number of times is reduced inside each map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from listsync import schemas
from listsync.functions.responses import is_success, json_body
from listsync.operators.sync import TARGET_COLUMNS, with_orders

KEY = ["group_id", "email"]


def _comparable(record: str) -> Column:
    """A record as values that can be compared: attributes in any order."""
    return F.struct(*[F.array_sort(F.map_entries(f"{record}.{c}")) if c == "attributes" else F.col(f"{record}.{c}")
                      for c in schemas.RECORD_FIELDS])


def _series(target: DataFrame, increments: DataFrame) -> DataFrame:
    """What each step wrote for each receiver: the ``record`` with the greatest
    ``change_id``, whether it ``adds`` the receiver and whether it ``changes`` the
    record before it. The target's own rows have no step."""
    record = F.struct(*schemas.RECORD_FIELDS)
    start = with_orders(target).select(*KEY, F.lit(None).cast("int").alias("step"), record.alias("record"), "receiver_id")
    written = (increments.groupBy(*KEY, "step").agg(F.max_by(record, "change_id").alias("record"))
               .withColumn("receiver_id", F.lit(None).cast("bigint")))
    in_order = Window.partitionBy(*KEY).orderBy(F.col("step").asc_nulls_first())
    series = (start.unionByName(written)
              .withColumn("previous", F.lag("record").over(in_order))
              .withColumn("adds", F.col("step").isNotNull() & (F.row_number().over(in_order) == 1)))
    changes = F.col("adds") | ~_comparable("record").eqNullSafe(_comparable("previous"))
    return series.withColumn("changes", changes).drop("previous")


def target_history(target: DataFrame, increments: DataFrame) -> DataFrame:
    """Every version of every receiver, with the steps ``from_step`` to ``to_step``
    for which the list held it; ``to_step`` is null for the version it still holds.

    The target is the list at step 0, and steps are applied as in
    :func:`fold_increments`. A record that is written again unchanged begins no
    version. A receiver's records meet in one task, at most one for each step.
    """
    receiver = Window.partitionBy(*KEY)
    versions = (_series(target, increments).withColumn("receiver_id", F.max("receiver_id").over(receiver))
                .where(F.col("step").isNull() | F.col("changes")).withColumn("from_step", F.coalesce("step", F.lit(0))))
    until = F.lead("from_step").over(receiver.orderBy("from_step")) - 1
    return versions.select("receiver_id", *KEY, *[F.col(f"record.{c}").alias(c) for c in schemas.RECORD_FIELDS],
                           "from_step", until.alias("to_step"))


def list_at_step(history: DataFrame, step: int) -> DataFrame:
    """The list as it stood after a step."""
    held = (F.col("from_step") <= step) & (F.col("to_step").isNull() | (F.col("to_step") >= step))
    return history.where(held).select(*TARGET_COLUMNS)


def fold_increments(target: DataFrame, increments: DataFrame) -> DataFrame:
    """The target after all steps of ``increments`` in ascending order.

    Within a step, the row with the greatest ``change_id`` replaces the whole
    record of its receiver, which keeps its ``receiver_id``, or adds the
    receiver. Nothing is deleted. ``added_step`` is the step that added the
    receiver (null if the target held it), ``changed_steps`` lists the steps
    that added or changed it and ``unchanged_steps`` those that wrote the same
    record again.

    A receiver's records meet in one task, at most one for each step.
    """
    step, changes = F.col("step"), F.col("changes")
    # Both lists hold no nulls, so rows of the target itself are in neither.
    return (_series(target, increments).groupBy(*KEY).agg(
        F.max("receiver_id").alias("receiver_id"),
        F.max_by("record", F.struct(step.isNotNull(), step)).alias("record"),
        F.min(F.when(F.col("adds"), step)).alias("added_step"),
        F.array_sort(F.collect_list(F.when(changes, step))).alias("changed_steps"),
        F.array_sort(F.collect_list(F.when(~changes, step))).alias("unchanged_steps"))
        .select("receiver_id", *KEY, *[F.col(f"record.{c}").alias(c) for c in schemas.RECORD_FIELDS],
                "added_step", "changed_steps", "unchanged_steps"))


def step_report(folded: DataFrame) -> DataFrame:
    """One row per step of :func:`fold_increments`: receivers added, changed,
    and written again unchanged."""
    changed = F.transform("changed_steps", lambda s: F.struct(
        s.alias("step"), F.when(s == F.col("added_step"), "added").otherwise("changed").alias("outcome")))
    same = F.transform("unchanged_steps", lambda s: F.struct(s.alias("step"), F.lit("unchanged").alias("outcome")))
    events = folded.select(F.explode(F.concat(changed, same)).alias("event")).select("event.*")
    return events.groupBy("step").agg(*[F.count_if(F.col("outcome") == x).alias(x)
                                        for x in ("added", "changed", "unchanged")])


def apply_delivery_log(target: DataFrame, log: DataFrame) -> DataFrame:
    """The target with the receivers that the service accepted.

    A receiver that the target lacks takes its remote id, activation time and
    source from its latest successful response whose body is a JSON object;
    values of another type, and all other columns, are null. ``delivered_at``
    is the time of a receiver's latest successful request, null without one.
    """
    def value(name: str, kind: str, cast: str) -> Column:
        found = F.try_variant_get("json", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(found) == kind, F.try_variant_get("json", f"$.{name}", cast)).alias(name)

    answers = (log.where(is_success("http_status")).withColumn("json", json_body("body"))
               .select(*KEY, "ts", "request_id", F.schema_of_variant("json").startswith("OBJECT").alias("is_object"),
                       F.struct(value("id", "BIGINT", "bigint"), value("activated", "BIGINT", "bigint"),
                                value("source", "STRING", "string")).alias("answer")))
    accepted = answers.groupBy(*KEY).agg(
        F.max("ts").alias("delivered_at"),
        F.max_by("answer", F.when(F.col("is_object"), F.struct("ts", "request_id"))).alias("answer"))
    joined = with_orders(target).withColumn("known", F.lit(True)).join(accepted, KEY, "full_outer")
    from_answer = {"receiver_id": "answer.id", "activated": "answer.activated", "source": "answer.source"}
    return joined.select(*[
        F.when(F.col("known"), F.col(c)).otherwise(F.col(from_answer[c])).alias(c) if c in from_answer else F.col(c)
        for c in TARGET_COLUMNS], "delivered_at")
