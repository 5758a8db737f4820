"""Tool calls in chats: linked to their results, put in order, validated and written as canonical JSON.

An assistant message may hold ``{"content": ..., "tool_calls": [{"id", "name", "arguments", "after"}]}``,
where ``after`` lists the calls whose results a call uses; a message of role ``tool`` holds
``{"tool_call_id", "content"}``.  Calls and results meet by conversation and identifier in
a hash join, so a very long conversation spreads over all tasks.  Only calls that depend on
each other are ordered together.
"""

from __future__ import annotations

import heapq
import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.llm.common import stored
from slatally.llm.components import connected_components
from slatally.operators.sequence import in_stretches, so_far

CALLS = "tool_calls array<struct<id:string,name:string,arguments:string,after:array<string>>>"
RESULT = "tool_call_id string, content string"
TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: Any) -> str:
    """JSON with sorted keys and without blanks."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parsed(text: str | None) -> Any:
    """The value of a JSON text; numbers that JSON lacks, such as NaN, are an error."""
    def refuse(name: str) -> None:
        raise ValueError(name)

    return json.loads(text or "", parse_constant=refuse)


def problem(value: Any, schema: dict, path: str = "arguments") -> str | None:
    """The first way in which a value breaks its JSON schema, or None.

    Knows type, enum, minimum, maximum, required, properties, additionalProperties and items.
    """
    kind, number = schema.get("type"), isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = {"number": number, "integer": number and value == int(value)}.get(kind, kind is None or isinstance(value, TYPES.get(kind, object)))
    if not fits:
        return f"{path}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not among the allowed values"
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name in known and (found := problem(value[name], known[name], f"{path}.{name}")):
                return found
            if name not in known and schema.get("additionalProperties") is False:
                return f"{path}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        return next((p for i, v in enumerate(value) if (p := problem(v, schema["items"], f"{path}[{i}]"))), None)
    return None


def ordered(group: pd.DataFrame) -> pd.DataFrame:
    """(key, place) of dependent calls (key, turn, after): each behind those it uses, else by turn; -1 for calls in or behind a cycle."""
    calls = {k: (t, {a for a in after if a != k}) for k, t, after in zip(group["key"], group["turn"], group["after"])}
    own = {k for k, after in zip(group["key"], group["after"]) if k in set(after)}
    waits = {k: len(after & calls.keys()) + (k in own) for k, (_, after) in calls.items()}
    users: dict[int, list[int]] = {}
    for k, (_, after) in calls.items():
        for a in after & calls.keys():
            users.setdefault(a, []).append(k)
    ready, places = [(calls[k][0], k) for k, n in waits.items() if not n], dict.fromkeys(calls, -1)
    heapq.heapify(ready)
    place = 0
    while ready:
        _, k = heapq.heappop(ready)
        places[k] = place
        place += 1
        for user in users.get(k, ()):
            waits[user] -= 1
            if not waits[user]:
                heapq.heappush(ready, (calls[user][0], user))
    return pd.DataFrame({"key": list(places), "place": list(places.values())})


def _places(calls: DataFrame, links: DataFrame) -> DataFrame:
    """(key, place) of the calls that others use or that use others; ``links`` holds (a, b): call a uses call b."""
    groups = connected_components(links)
    used = links.groupBy(F.col("a").alias("key")).agg(F.collect_set("b").alias("after"))
    members = calls.select("key", "turn").join(groups, F.col("key") == F.col("node")).join(used, "key", "left").select(
        "root", "key", "turn", F.coalesce("after", F.array().cast("array<long>")).alias("after"))
    # Many small groups: dealt out in full, as they cost time rather than bytes.
    parts = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(parts, "root").groupBy("root").applyInPandas(ordered, "key long, place int")


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and per result that no call asked for: what was called, what came back, and what is wrong.

    Columns: conv_id, call_id, nth (which call with this identifier in its conversation), turn
    (of the call, else of the result), place (its order among calls that depend on each other,
    0 for others, -1 in a cycle), problem (null if all is well) and record, the call with its
    result as canonical JSON.  ``schemas`` has the JSON schema of each tool's arguments.

    Where an identifier is used again, a result or a use belongs to the latest call before it,
    or to the first if there is none; the earliest result of a call counts.  Repeated rows count
    once.  Messages that are null or not JSON hold no calls; identifiers that are null link
    nothing and are left out.
    """
    name = F.xxhash64("conv_id", "id").alias("name")
    made = messages.where(F.col("role") == "assistant").select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("n", "call"))
    made = made.where("call.id IS NOT NULL").groupBy("conv_id", F.col("call.id").alias("id"), F.struct("turn", "n").alias("at")).agg(F.min("call").alias("call"))
    given = messages.where(F.col("role") == "tool").select("conv_id", "turn", F.from_json("text", RESULT).alias("r")).where("r.tool_call_id IS NOT NULL")
    after_all = F.struct("turn", F.lit(2 ** 31 - 1).alias("n")).alias("at")  # of the same turn
    given = given.groupBy("conv_id", F.col("r.tool_call_id").alias("id"), after_all).agg(F.min("r.content").alias("content"))
    uses = made.select("conv_id", "at", F.col("id").alias("user"), F.explode("call.after").alias("id")).where("id IS NOT NULL")

    # A running count of the calls with one identifier tells which of them an event belongs to.
    events = made.select(name, "conv_id", "id", "at", F.lit(1).alias("one"), "call").unionByName(
        given.select(name, "conv_id", "id", "at", F.lit(0).alias("one"), "content", F.lit(True).alias("result")), allowMissingColumns=True).unionByName(
        uses.select(name, "at", F.lit(0).alias("one"), F.xxhash64("conv_id", "user").alias("user")), allowMissingColumns=True)
    events = in_stretches(stored(events), ["name"], "at")
    counted = so_far(events, ["name"], "at", F.col("stretch"), {"nth": F.col("one")}, {}).withColumn("nth", F.greatest("nth", F.lit(1)))
    counted = stored(counted.withColumn("key", F.xxhash64("name", "nth")))

    calls = counted.where("one = 1").select("key", "name", "at", "conv_id", "id", "nth", "at.turn", "call.name", "call.arguments").toDF(
        "key", "name", "at", "conv_id", "id", "nth", "turn", "tool", "arguments")
    users = calls.select(F.col("name").alias("user"), "at", F.col("key").alias("a"))
    links = counted.where("user IS NOT NULL").select("user", "at", F.col("key").alias("b")).join(users, ["user", "at"]).select("a", "b").distinct()
    links = stored(links.join(calls.select(F.col("key").alias("b")), "b", "left_semi"))
    own = links.where("a = b").select(F.col("a").alias("key"), F.lit(True).alias("own"))
    placed = calls.join(_places(calls, links), "key", "left").join(own, "key", "left").withColumn(
        "place", F.when(F.col("own"), -1).otherwise(F.coalesce("place", F.lit(0))))
    results = counted.where("result").groupBy("key").agg(
        F.min(F.struct("at.turn", "content", "conv_id", "id", "nth")).alias("r"))
    linked = placed.join(results, "key", "full_outer")

    @F.pandas_udf("problem string, record string")
    def write(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([_written(*row, schemas) for row in rows.itertuples(index=False)], columns=["problem", "record"])

    row = F.struct(F.coalesce("id", "r.id").alias("id"), F.col("id").isNotNull().alias("called"), F.col("r").isNotNull().alias("answered"),
                   "tool", "arguments", F.col("r.content").alias("content"), F.coalesce("place", F.lit(0)).alias("place"),
                   F.coalesce(F.col("turn") > F.col("r.turn"), F.lit(False)).alias("early"))
    return linked.select(F.coalesce("conv_id", "r.conv_id").alias("conv_id"), F.coalesce("nth", "r.nth").alias("nth"), F.coalesce("turn", "r.turn").alias("turn"),
                         row.alias("row"), write(row).alias("out")).select(
        "conv_id", F.col("row.id").alias("call_id"), "nth", "turn", "row.place", "out.problem", "out.record")


def _written(call_id: str, called: bool, answered: bool, name: str | None, arguments: str | None, content: str | None, place: int, early: bool,
             schemas: dict[str, dict]) -> tuple[str | None, str]:
    found, value = None, arguments
    try:
        value = parsed(arguments) if called else None
    except ValueError:
        found = "arguments: not JSON"
    if not called:
        found = "result without a call"
    elif name not in schemas:
        found = "unknown tool"
    elif not found:
        found = problem(value, schemas[name])
    if not found:
        found = "in a cycle" if place < 0 else "no result" if not answered else "result before its call" if early else None
    return found, canonical({"id": call_id, "name": name, "arguments": value, "result": content})
