"""Single-value lookups over dimension and entity-attribute-value tables.

Every lookup is a join to a table reduced to one row per key, so a repeated or
conflicting source row can never multiply fact rows; where the source has
several values for one key the choice is fixed (smallest name, largest
override, smallest user id) and :mod:`slatally.plans.quality` lists the conflicts.
The reduced tables are tiny (bounded by the dimension) and Spark broadcasts them
under its size threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatally.config import DEFAULT, SlaConfig


def name_key(c: str | Column) -> Column:
    """Names compared ignoring case and trailing spaces."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def constants(issue_constants: DataFrame, kind: str) -> DataFrame:
    """``(id, pname)`` of one kind of issue constant; rows equal in (kind, id) are copies."""
    return (
        issue_constants.filter(F.col("kind") == kind)
        .dropDuplicates(["kind", "id"])
        .select("id", "pname")
    )


def issue_custom_fields(custom_fields: DataFrame, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Per issue: responsible user name (smallest stored value) and downtime override (largest)."""
    cf = custom_fields.filter(F.col("customfield").isin(cfg.responsible_field, cfg.override_field))
    return cf.groupBy(F.col("issue").alias("issue_id")).agg(
        F.min(F.when(F.col("customfield") == cfg.responsible_field, F.col("stringvalue"))).alias("responsible"),
        F.max(F.when(F.col("customfield") == cfg.override_field, F.col("numbervalue"))).alias("override"),
    )


def component_params(factors: DataFrame, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Rate-card parameter codes as named columns per component.

    ``a``, ``b``, ``qpl``, ``change_price`` and ``incident_price`` default to 0;
    ``fee`` stays null when the component has none.
    """
    f = factors.select("component_id", "priority_id", "factor").distinct()

    def code(c: int) -> Column:
        return F.max(F.when(F.col("priority_id") == c, F.col("factor")))

    return f.groupBy("component_id").agg(
        F.coalesce(code(cfg.code_a), F.lit(0.0)).alias("a"),
        F.coalesce(code(cfg.code_b), F.lit(0.0)).alias("b"),
        F.coalesce(code(cfg.code_qpl), F.lit(0.0)).alias("qpl"),
        F.coalesce(code(cfg.code_change_price), F.lit(0.0)).alias("change_price"),
        F.coalesce(code(cfg.code_incident_price), F.lit(0.0)).alias("incident_price"),
        code(cfg.code_fee).alias("fee"),
    )


def priority_weights(factors: DataFrame, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """``(component_id, priority, factor)`` for the weight codes, one row per key."""
    return (
        factors.filter(F.col("priority_id").isin(*cfg.weight_codes))
        .groupBy("component_id", F.col("priority_id").alias("priority"))
        .agg(F.max("factor").alias("factor"))
    )


def user_ids(users: DataFrame) -> DataFrame:
    """``(name_key, user_id)``: the smallest id per case- and trailing-space-insensitive name."""
    return users.groupBy(name_key("username").alias("name_key")).agg(F.min("id").alias("user_id"))


def user_lookup(custom_fields: DataFrame, users: DataFrame, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Each distinct responsible name (as stored) with the user id it resolves to."""
    names = (
        custom_fields.filter((F.col("customfield") == cfg.responsible_field) & F.col("stringvalue").isNotNull())
        .select(F.col("stringvalue").alias("responsible"))
        .distinct()
    )
    return names.join(user_ids(users), name_key("responsible") == F.col("name_key"), "left").select(
        "responsible", "user_id"
    )


def services(owners: DataFrame, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Monitored services: ``(service, person_uid)`` with the smallest owner per service."""
    return (
        owners.filter(F.col("sla_type") == cfg.uptime_type)
        .groupBy(F.col("component_info").alias("service"))
        .agg(F.min("owner").alias("person_uid"))
    )
