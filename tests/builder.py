"""Small source bundles built in the test from Python rows (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from slatally.sources.tables import SCHEMAS, Sources, ddl

CONSTANTS = [
    {"kind": "IssueType", "id": 32, "pname": "Инцидент"},
    {"kind": "IssueType", "id": 38, "pname": "Изменение"},
    {"kind": "IssueType", "id": 3, "pname": "Задача"},
    {"kind": "Priority", "id": 1, "pname": "P1"},
    {"kind": "Priority", "id": 2, "pname": "P2"},
    {"kind": "Priority", "id": 3, "pname": "P3"},
    {"kind": "Status", "id": 1, "pname": "Open"},
    {"kind": "Status", "id": 5, "pname": "Resolved"},
    {"kind": "Status", "id": 6, "pname": "Closed"},
    {"kind": "Resolution", "id": 1, "pname": "Fixed"},
    {"kind": "Resolution", "id": 2, "pname": "Won't fix"},
]


def frame(spark: SparkSession, name: str, rows: list[dict]):
    cols = [c for c, _ in SCHEMAS[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl(name))


def bundle(spark: SparkSession, **tables: list[dict]) -> Sources:
    data = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    if "issue_constants" not in tables:
        data["issue_constants"] = frame(spark, "issue_constants", CONSTANTS)
    return Sources(spark, "unused", overrides=data)


class ChangeLog:
    """Accumulates change groups and status items for made-up issues."""

    def __init__(self):
        self.groups: list[dict] = []
        self.items: list[dict] = []

    def add(self, issue: int, when: datetime, value: str, field: str = "status"):
        gid = len(self.groups) + 1
        self.groups.append({"id": gid, "issueid": issue, "created": when})
        self.items.append({"id": gid, "groupid": gid, "fieldtype": "system", "field": field, "newvalue": value})

    def steps(self, issue: int, *spec: tuple[str, datetime]):
        for state, when in spec:
            self.add(issue, when, "1" if state == "O" else "5")
