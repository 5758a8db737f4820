"""Scan the tracker, rate-card and monitoring tables with their declared schemas.

Each table is read from ``<location>/<name>.parquet`` (a file or a folder of
part files).  The declared columns are checked against the stored schema before
any job runs, so a renamed or dropped column fails the run instead of turning
into silent NULLs, and every column is cast to its declared type.  Only the
columns a plan selects reach the scan: Catalyst prunes the rest.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatally.functions.timefn import ntz

# Declared column types of every source table, in storage order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "issues": [
        ("id", "bigint"), ("pkey", "string"), ("project", "bigint"), ("reporter", "string"),
        ("assignee", "string"), ("issuetype", "int"), ("summary", "string"), ("priority", "int"),
        ("resolution", "int"), ("issuestatus", "int"), ("created", "timestamp_ntz"),
        ("updated", "timestamp_ntz"), ("duedate", "timestamp_ntz"),
        ("resolutiondate", "timestamp_ntz"), ("votes", "int"),
    ],
    "links": [
        ("source_node_id", "bigint"), ("source_node_entity", "string"), ("sink_node_id", "bigint"),
        ("sink_node_entity", "string"), ("association_type", "string"),
    ],
    "components": [
        ("id", "bigint"), ("project", "bigint"), ("cname", "string"), ("description", "string"),
        ("lead", "string"), ("assigneetype", "int"),
    ],
    "change_groups": [
        ("id", "bigint"), ("issueid", "bigint"), ("author", "string"), ("created", "timestamp_ntz"),
    ],
    "change_items": [
        ("id", "bigint"), ("groupid", "bigint"), ("fieldtype", "string"), ("field", "string"),
        ("oldvalue", "string"), ("oldstring", "string"), ("newvalue", "string"),
        ("newstring", "string"),
    ],
    "custom_fields": [
        ("id", "bigint"), ("issue", "bigint"), ("customfield", "bigint"), ("parentkey", "string"),
        ("stringvalue", "string"), ("numbervalue", "double"), ("textvalue", "string"),
        ("datevalue", "timestamp_ntz"),
    ],
    "issue_constants": [
        ("kind", "string"), ("id", "int"), ("pname", "string"), ("description", "string"),
        ("sequence", "int"),
    ],
    "users": [
        ("id", "int"), ("username", "string"), ("lower_user_name", "string"),
        ("display_name", "string"), ("email_address", "string"), ("active", "int"),
    ],
    "memberships": [
        ("id", "bigint"), ("user_name", "string"), ("group_name", "string"),
        ("membership_type", "string"),
    ],
    "factors": [("component_id", "bigint"), ("priority_id", "int"), ("factor", "double")],
    "owners": [
        ("owner", "int"), ("component_id", "bigint"), ("component_info", "string"),
        ("sla_type", "int"),
    ],
    "alerts": [
        ("alertid", "bigint"), ("server", "string"), ("eventid", "bigint"), ("clock", "bigint"),
        ("sendto", "string"), ("subject", "string"), ("message", "string"), ("status", "int"),
        ("retries", "int"), ("error", "string"), ("esc_step", "int"),
    ],
}


class MissingColumnError(ValueError):
    """A source table lacks a column its declared schema requires."""


def ddl(name: str) -> str:
    """The declared schema of a table as a DDL string (for stream readers)."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check that ``df`` has every declared column of ``name`` and cast it to the declared types."""
    present = {f.name.lower() for f in df.schema.fields}
    missing = [c for c, _ in SCHEMAS[name] if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks declared columns {missing}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table with its declared column types."""
    return conform(spark.read.parquet(table_path(location, name)), name)


class Sources:
    """Lazily opened source tables of one location.

    Attribute access (``src.issues``) reads and validates the table once per
    instance; the resulting DataFrame is reused so that plans built from the
    same bundle share scans and exchanges.
    """

    def __init__(self, spark: SparkSession, location: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.supplied = bool(overrides)  # some tables are not those of the location
        self._cache: dict[str, DataFrame] = {}
        for name, df in (overrides or {}).items():
            self._cache[name] = conform(df, name)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy of this bundle with one table replaced (used by incremental jobs)."""
        return Sources(self.spark, self.location, self._cache | {name: df})

    def known_before(self, when: datetime) -> "Sources":
        """This bundle without the tickets, edits and alerts that came later; everything else is as it is now."""
        early, clock = F.col("created") < ntz(when), F.lit(int((when - datetime(1970, 1, 1)).total_seconds()))
        return (
            self.with_table("issues", self.issues.filter(early))
            .with_table("change_groups", self.change_groups.filter(early))
            .with_table("alerts", self.alerts.filter(F.col("clock") < clock))
        )

