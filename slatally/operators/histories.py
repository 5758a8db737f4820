"""Ticket fields over time: the validity periods of every value, and who was assigned while a ticket was in work."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.functions.timefn import minute_index, ntz
from slatally.operators.lookups import name_key
from slatally.operators.periods import Grid
from slatally.operators.sequence import bucket_of, in_stretches, neighbour, so_far
from slatally.session import not_broadcast, spread

# Field names in the change log, and the columns of issues that hold their current values.
FIELDS = {"status": "issuestatus", "priority": "priority", "resolution": "resolution", "assignee": "assignee"}
BEGINNING = datetime(1000, 1, 1)  # before any ticket


def field_changes(issues: DataFrame, change_groups: DataFrame, change_items: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """``issue_id, field, ts, old, new``: one change per field and time, for issues that exist.

    Of several changes at one time the greatest item id gives the new value and the smallest
    the old one.  Rows that share an id are copies.
    """
    items = change_items.select("id", "groupid", F.lower(F.rtrim("field")).alias("field"), "oldvalue", "newvalue").filter(F.col("field").isin(*fields))
    items = spread(items, "id").dropDuplicates(["id"])
    groups = change_groups.select(F.col("id").alias("groupid"), F.col("issueid").alias("issue_id"), F.col("created").alias("ts"))
    groups = not_broadcast(spread(groups, "groupid").dropDuplicates(["groupid"])).join(issues.select(F.col("id").alias("issue_id")), "issue_id", "left_semi")
    changes = not_broadcast(spread(items, "groupid")).join(groups, "groupid")
    return spread(changes, "issue_id", "field", "ts").groupBy("issue_id", "field", "ts").agg(
        F.min_by("oldvalue", "id").alias("old"), F.max_by("newvalue", "id").alias("new")
    )


def ticket_history(
    issues: DataFrame, change_groups: DataFrame, change_items: DataFrame, fields: tuple[str, ...] = tuple(FIELDS)
) -> DataFrame:
    """``issue_id, field, valid_from, valid_to, value`` without gaps or overlaps per issue and field.

    A value holds from its change to the next one that differs.  Before a field's first change
    its old value holds, from the issue's creation on; a field that never changed keeps its
    stored value.  The last period has no end.
    """
    changes = field_changes(issues, change_groups, change_items, fields)
    firsts = changes.groupBy("issue_id", "field").agg(F.min_by(F.struct("ts", "old"), "ts").alias("first"))
    stored = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(FIELDS[f]).cast("string").alias("now")) for f in fields]))
    starts = (
        issues.select(F.col("id").alias("issue_id"), F.col("created").alias("ts"), stored.alias("s"))
        .select("issue_id", "ts", "s.*")
        .join(not_broadcast(firsts), ["issue_id", "field"], "left")
        .filter(F.col("first").isNull() | (F.col("first.ts") > F.col("ts")))
        .select("issue_id", "field", "ts", F.when(F.col("first").isNull(), F.col("now")).otherwise(F.col("first.old")).alias("value"))
    )
    keys = ["issue_id", "field"]
    points = in_stretches(starts.unionByName(changes.select(*keys, "ts", F.col("new").alias("value"))), keys, "ts")
    bucket = bucket_of(points, F.to_date("ts")).alias("bucket")
    points = points.select(*keys, "ts", "value", bucket)
    before = neighbour(points, keys, "ts", F.col("bucket"), F.struct("value"), "before")
    changed = before.filter(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))).drop("before")
    return neighbour(changed, keys, "ts", F.col("bucket"), F.col("ts"), "valid_to", after=True).select(
        *keys, F.col("ts").alias("valid_from"), "valid_to", "value"
    )


def assigned_minutes(intervals: DataFrame, assignees: DataFrame, grid: Grid) -> DataFrame:
    """``issue_id, assignee, period_start, minutes``: minutes in work, split where the assignee changes.

    ``intervals`` holds disjoint ``(issue_id, start, end)``, ``assignees`` the ticket history of
    that field.  Both are turned into points in time; between two points the ticket is in work
    or not, and somebody or nobody is assigned, so the pieces are as many as the points however
    often a ticket was reopened and passed on.  Time before the first assignee counts as theirs.
    """
    real = intervals.filter(F.col("end").isNull() | (F.col("end") > F.col("start")))
    nothing = F.lit(None).cast("struct<name:string>")
    edges = real.select("issue_id", F.explode(F.array(F.struct(F.col("start").alias("ts"), F.lit(1).alias("work")),
                                                      F.struct(F.col("end").alias("ts"), F.lit(-1).alias("work")))).alias("e"))
    edges = edges.select("issue_id", "e.ts", "e.work", nothing.alias("who")).filter("ts IS NOT NULL")
    firsts = assignees.groupBy("issue_id").agg(F.min("valid_from").alias("first"))
    names = assignees.join(firsts, "issue_id").select(
        "issue_id", F.when(F.col("valid_from") == F.col("first"), ntz(BEGINNING)).otherwise(F.col("valid_from")).alias("ts"),
        F.lit(0).alias("work"), F.struct(name_key("value").alias("name")).alias("who"),
    ).join(real.select("issue_id"), "issue_id", "left_semi")
    points = edges.unionByName(names).groupBy("issue_id", "ts").agg(F.sum("work").alias("work"), F.max("who").alias("who"))
    points = in_stretches(points, ["issue_id"], "ts")
    points = points.withColumn("bucket", bucket_of(points, F.to_date("ts")))
    known = so_far(points, ["issue_id"], "ts", F.col("bucket"), {"working": F.col("work")}, {"assigned": F.col("who")})
    pieces = neighbour(known, ["issue_id"], "ts", F.col("bucket"), F.col("ts"), "until", after=True).filter("working > 0")
    cut = pieces.select("issue_id", F.col("assigned.name").alias("assignee"), "ts", "until",
                        grid.overlapping(F.col("ts"), F.col("until")).alias("period_start"))
    end, start = grid.end_of("period_start"), F.greatest("ts", grid.start_of("period_start"))
    minutes = minute_index(F.least(F.coalesce("until", end), end)) - minute_index(start)
    return cut.groupBy("issue_id", "assignee", "period_start").agg(F.sum(F.greatest(minutes, F.lit(0))).alias("minutes")).filter("minutes > 0")


def work_by_assignee(minutes: DataFrame) -> DataFrame:
    """Incidents and minutes per assignee (null: nobody) and month."""
    return minutes.groupBy("assignee", "period_start").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("minutes").cast("long").alias("minutes")
    )


def incidents_around(changes: DataFrame, incidents: DataFrame, days: int) -> DataFrame:
    """Add ``incidents_before`` and ``incidents_after``: incidents of the component within ``days`` of ``done``.

    ``changes`` holds ``issue_id, component_id, done`` and ``incidents`` ``component_id, created``.
    A moment is the difference of running counts, so no change is paired with its incidents.
    The incident at the moment itself counts as after, the one at the end of the window not.
    """
    moments = {"first": -days, "middle": 0, "last": days}
    asked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("which"), (F.col("done") + F.expr(f"INTERVAL '{24 * shift}' HOUR") - F.expr("INTERVAL '0.000001' SECOND")).alias("ts"))
        for name, shift in moments.items()
    ]))
    points = changes.select("component_id", "issue_id", asked.alias("a")).select("component_id", "issue_id", "a.*", F.lit(0).alias("n")).unionByName(
        incidents.select("component_id", F.col("created").alias("ts"), F.lit(1).alias("n")), allowMissingColumns=True)
    points = in_stretches(points, ["component_id"], "ts")
    counted = so_far(points, ["component_id"], "ts", bucket_of(points, F.to_date("ts")), {"seen": F.col("n")}, {}).filter("which IS NOT NULL")
    seen = {name: F.max(F.when(F.col("which") == name, F.col("seen"))) for name in moments}
    return changes.join(counted.groupBy("issue_id", "component_id").agg(
        (seen["middle"] - seen["first"]).alias("incidents_before"), (seen["last"] - seen["middle"]).alias("incidents_after")
    ), ["issue_id", "component_id"])
