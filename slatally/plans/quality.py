"""Data-quality checks over the raw tracker, rate-card and owner tables.

Each check lists the rows that would make a scheme pay the wrong amount:
stale statuses, ambiguous names, repeated deliveries, conflicting single-value
lookups and dangling references.  All are aggregates and anti-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.config import DEFAULT, SlaConfig
from slatally.operators.lookups import name_key
from slatally.operators.timeline import status_changes
from slatally.sources.tables import SCHEMAS, Sources


def status_drift(src: Sources) -> DataFrame:
    """Tickets whose stored status differs from the last status change in their history."""
    changes = status_changes(src.change_groups, src.change_items)
    last = changes.groupBy("issue_id").agg(F.max(F.struct("ts", "item_id", "newvalue")).alias("last"))
    issues = src.issues.select(F.col("id").alias("issue_id"), "pkey", "issuestatus")
    return (
        issues.join(last, "issue_id")
        .filter(~F.col("issuestatus").cast("string").eqNullSafe(F.col("last.newvalue")))
        .select(
            "issue_id", "pkey", "issuestatus",
            F.col("last.newvalue").alias("last_status"), F.col("last.ts").alias("last_change"),
        )
    )


def component_name_conflicts(src: Sources) -> DataFrame:
    """Components whose name, ignoring case and trailing spaces, another component shares."""
    c = src.components.select(F.col("id").alias("component_id"), "cname", "project", name_key("cname").alias("name_key"))
    counts = c.groupBy("name_key").agg((F.count(F.lit(1)) - 1).alias("others"))
    return c.join(counts, "name_key").filter(F.col("others") > 0).select(
        "component_id", "cname", "project", "name_key", "others"
    )


def owner_name_mismatches(src: Sources, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Owner rows whose component name and id disagree, with the kind of disagreement."""
    o = (
        src.owners.filter(F.col("sla_type").isin(cfg.penalty_type, cfg.reward_type, cfg.fixed_type))
        .groupBy("owner", "component_id", "component_info", "sla_type")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    c = src.components.select(F.col("id").alias("component_id"), "cname")
    j = o.join(c, "component_id", "left")
    problem = (
        F.when(F.col("component_id").isNull(), F.lit("no_component_id"))
        .when(F.col("cname").isNull(), F.lit("unknown_component"))
        .when(name_key("component_info") != name_key("cname"), F.lit("name_differs"))
        .when(F.col("component_info") != F.col("cname"), F.lit("stored_differently"))
    )
    return j.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "owner", "component_id", "component_info", "sla_type", "cname", "problem", "copies"
    )


def repeated_change_rows(src: Sources) -> DataFrame:
    """Change-log ids delivered more than once, and whether the copies agree in every column.

    Ids are counted first, so that only the rows of repeated ones move with their texts.
    """
    out = []
    for name in ("change_groups", "change_items"):
        t = src.table(name)
        cols = [c for c, _ in SCHEMAS[name]]
        repeated = t.groupBy("id").count().filter("count > 1").select(F.col("id").alias("repeated_id"))
        copies = t.join(repeated, F.col("id").eqNullSafe(F.col("repeated_id")), "left_semi")
        g = copies.groupBy("id").agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("variants"),
        )
        out.append(
            g.select(
                F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "copies",
                (F.col("variants") == 1).alias("all_equal"),
            )
        )
    return out[0].unionByName(out[1])


def lookup_conflicts(src: Sources, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Keys a single-value lookup finds with several distinct values."""
    cf = src.custom_fields
    resp = (
        cf.filter((F.col("customfield") == cfg.responsible_field) & F.col("stringvalue").isNotNull())
        .groupBy("issue").agg(F.count_distinct("stringvalue").alias("n"))
        .select(F.lit("responsible").alias("kind"), F.col("issue").cast("string").alias("key_value"), "n")
    )
    over = (
        cf.filter((F.col("customfield") == cfg.override_field) & F.col("numbervalue").isNotNull())
        .groupBy("issue").agg(F.count_distinct("numbervalue").alias("n"))
        .select(F.lit("override").alias("kind"), F.col("issue").cast("string").alias("key_value"), "n")
    )
    fac = (
        src.factors.groupBy("component_id", "priority_id").agg(F.count_distinct("factor").alias("n"))
        .select(
            F.lit("factor").alias("kind"),
            F.concat_ws("/", F.col("component_id").cast("string"), F.col("priority_id").cast("string")).alias("key_value"),
            "n",
        )
    )
    usr = (
        src.users.groupBy(name_key("username").alias("k")).agg(F.count_distinct("id").alias("n"))
        .select(F.lit("user").alias("kind"), F.col("k").alias("key_value"), "n")
    )
    svc = (
        src.owners.filter(F.col("sla_type") == cfg.uptime_type)
        .groupBy("component_info").agg(F.count_distinct("owner").alias("n"))
        .select(F.lit("service_owner").alias("kind"), F.col("component_info").alias("key_value"), "n")
    )
    allk = resp.unionByName(over).unionByName(fac).unionByName(usr).unionByName(svc)
    return allk.filter(F.col("n") > 1).select("kind", "key_value", F.col("n").cast("long").alias("n_values"))


def reference_integrity(src: Sources) -> DataFrame:
    """Every id that points at a missing row, per referring table and column."""
    ids = src.issues.select(F.col("id").alias("ref"))
    comps = src.components.select(F.col("id").alias("ref"))
    groups = src.change_groups.select(F.col("id").alias("ref")).distinct()
    const = src.issue_constants

    def missing(table: str, column: str, values: DataFrame, targets: DataFrame) -> DataFrame:
        v = values.filter(F.col("v").isNotNull())
        return (
            v.join(targets, v["v"] == targets["ref"], "left_anti")
            .groupBy("v").agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("v").cast("bigint").alias("missing_id"), "rows",
            )
        )

    def kind_ids(kind: str) -> DataFrame:
        return const.filter(F.col("kind") == kind).select(F.col("id").cast("bigint").alias("ref")).distinct()

    checks = [
        missing("links", "source_node_id", src.links.select(F.col("source_node_id").alias("v")), ids),
        missing(
            "links", "sink_node_id",
            src.links.filter(F.col("association_type") == "IssueComponent").select(F.col("sink_node_id").alias("v")),
            comps,
        ),
        missing("change_groups", "issueid", src.change_groups.select(F.col("issueid").alias("v")), ids),
        missing("change_items", "groupid", src.change_items.select(F.col("groupid").alias("v")), groups),
        missing("custom_fields", "issue", src.custom_fields.select(F.col("issue").alias("v")), ids),
        missing("factors", "component_id", src.factors.select(F.col("component_id").alias("v")), comps),
        missing("issues", "priority", src.issues.select(F.col("priority").cast("bigint").alias("v")), kind_ids("Priority")),
        missing("issues", "issuetype", src.issues.select(F.col("issuetype").cast("bigint").alias("v")), kind_ids("IssueType")),
        missing("issues", "resolution", src.issues.select(F.col("resolution").cast("bigint").alias("v")), kind_ids("Resolution")),
        missing("issues", "issuestatus", src.issues.select(F.col("issuestatus").cast("bigint").alias("v")), kind_ids("Status")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def location_flag(src: Sources, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Per ticket: its location custom field and a flag of 100 when it names the flagged site, else 0."""
    loc = (
        src.custom_fields.filter(F.col("customfield") == cfg.location_field)
        .groupBy(F.col("issue").alias("issue_id"))
        .agg(
            F.min("stringvalue").alias("location"),
            F.max((F.col("stringvalue") == cfg.flagged_location).cast("int")).alias("hit"),
        )
    )
    return (
        src.issues.select(F.col("id").alias("issue_id"), "pkey")
        .join(loc, "issue_id", "left")
        .select(
            "issue_id", "pkey", "location",
            F.when(F.col("hit") == 1, F.lit(cfg.location_flag_value)).otherwise(F.lit(0)).alias("flag"),
        )
    )
