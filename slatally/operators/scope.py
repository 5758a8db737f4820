"""Which issues and components each scheme works on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.config import DEFAULT, SlaConfig
from slatally.operators.lookups import constants
from slatally.session import not_broadcast

PENALTY, INCIDENT_REPORT, REWARD = "penalty", "incident_report", "reward"


def component_links(links: DataFrame, components: DataFrame) -> DataFrame:
    """Distinct ``(issue_id, component_id)`` component links to components that exist."""
    pairs = (
        links.filter(F.col("association_type") == "IssueComponent")
        .select(F.col("source_node_id").alias("issue_id"), F.col("sink_node_id").alias("component_id"))
        .distinct()
    )
    return pairs.join(components.select(F.col("id").alias("component_id")), "component_id", "left_semi")


def scoped_issues(
    issues: DataFrame,
    links: DataFrame,
    components: DataFrame,
    issue_constants: DataFrame,
    cfg: SlaConfig = DEFAULT,
) -> DataFrame:
    """``(scheme, issue_id, component_id, pkey, issuetype, type_name)`` for every scheme.

    * ``penalty``: incidents whose resolution is null or not "won't fix";
    * ``incident_report``: incidents with a resolution other than "won't fix";
    * ``reward``: incidents and changes with a resolution other than "won't fix".

    An issue counts once in each of its components.
    """
    types = constants(issue_constants, "IssueType").select(
        F.col("id").alias("issuetype"), F.col("pname").alias("type_name")
    )
    typed = issues.select(
        F.col("id").alias("issue_id"), "pkey", "issuetype", "resolution"
    ).join(types, "issuetype")
    incident = F.col("type_name") == cfg.incident_type
    change = F.col("type_name") == cfg.change_type
    resolved = F.col("resolution").isNotNull() & (F.col("resolution") != cfg.wont_fix)
    schemes = F.array(
        F.when(incident & (F.col("resolution").isNull() | (F.col("resolution") != cfg.wont_fix)), F.lit(PENALTY)),
        F.when(incident & resolved, F.lit(INCIDENT_REPORT)),
        F.when((incident | change) & resolved, F.lit(REWARD)),
    )
    tagged = typed.select(
        "issue_id", "pkey", "issuetype", "type_name", F.explode(schemes).alias("scheme")
    ).filter(F.col("scheme").isNotNull())
    return not_broadcast(tagged).join(component_links(links, components), "issue_id").select(
        "scheme", "issue_id", "component_id", "pkey", "issuetype", "type_name"
    )


def scope_ids(pairs: DataFrame, *schemes: str, cfg: SlaConfig = DEFAULT) -> DataFrame:
    """Distinct issues of the given schemes with an ``is_change`` flag."""
    return (
        pairs.filter(F.col("scheme").isin(*schemes))
        .select("issue_id", (F.col("type_name") == cfg.change_type).alias("is_change"))
        .distinct()
    )
