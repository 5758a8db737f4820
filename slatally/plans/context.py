"""Shared intermediates of the service-level jobs.

``SlaJobs`` wraps one :class:`~slatally.sources.tables.Sources` bundle and
builds each intermediate (status steps, numbering, bounds, scope, lookups)
once, so that every report and ledger built from it shares the same plan
fragments; within one action Spark reuses their exchanges.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatally.config import DEFAULT, SlaConfig
from slatally.operators import lookups, scope, timeline
from slatally.operators.periods import Grid
from slatally.operators.sequence import in_stretches
from slatally.session import materialize, not_broadcast
from slatally.sources.tables import Sources


class SlaJobs:
    """The intermediates of one bundle.

    ``store_charged`` writes time-in-state rows once, for jobs that build several results of them.
    """

    def __init__(self, src: Sources, cfg: SlaConfig = DEFAULT, checkpoint_steps: bool = True, store_charged: bool = False):
        self.src = src
        self.cfg = cfg
        self.checkpoint_steps = checkpoint_steps
        self.store_charged = store_charged
        self.spark = src.spark
        self._counts: dict[Grid, DataFrame] = {}
        self._charged: dict[tuple, DataFrame] = {}

    def with_factors(self, factors: DataFrame) -> "SlaJobs":
        """The same intermediates under another rate card; what doesn't depend on it is shared."""
        self.numbered, self.bounds, self.pairs, self.fields  # built here once, not by every copy
        other = copy(self)
        for priced in ("params", "weights"):
            other.__dict__.pop(priced, None)
        other.src = self.src.with_table("factors", factors)
        return other

    # change log -------------------------------------------------------------
    @cached_property
    def steps(self) -> DataFrame:
        """Status steps, materialised once: bounds, numbering and day totals all read them."""
        steps = timeline.status_steps(self.src.change_groups, self.src.change_items, self.cfg)
        return in_stretches(steps, ["issue_id"], "ts") if self.checkpoint_steps else steps

    @cached_property
    def bounds(self) -> DataFrame:
        return timeline.lifecycle_bounds(self.steps)

    @cached_property
    def numbered(self) -> DataFrame:
        return timeline.numbered_steps(self.steps)

    def counts(self, grid: Grid) -> DataFrame:
        if grid not in self._counts:
            self._counts[grid] = timeline.period_counts(self.numbered, grid)
        return self._counts[grid]

    # scope and lookups --------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        s = self.src
        return scope.scoped_issues(s.issues, s.links, s.components, s.issue_constants, self.cfg)

    @cached_property
    def fields(self) -> DataFrame:
        return lookups.issue_custom_fields(self.src.custom_fields, self.cfg)

    @cached_property
    def params(self) -> DataFrame:
        return lookups.component_params(self.src.factors, self.cfg)

    @cached_property
    def weights(self) -> DataFrame:
        return lookups.priority_weights(self.src.factors, self.cfg)

    @cached_property
    def priority_names(self) -> DataFrame:
        return lookups.constants(self.src.issue_constants, "Priority").select(
            F.col("id").alias("priority"), F.col("pname").alias("priority_name")
        )

    @cached_property
    def priorities(self) -> DataFrame:
        """What weighs an issue's minutes: its priority and the manual override."""
        i = self.src.issues.select(F.col("id").alias("issue_id"), "priority")
        return not_broadcast(i).join(self.fields.select("issue_id", "override"), "issue_id", "left")

    @cached_property
    def issue_details(self) -> DataFrame:
        """Issue attributes that reports only show."""
        i = self.src.issues.select(F.col("id").alias("issue_id"), "summary", "created")
        return not_broadcast(i).join(self.fields.select("issue_id", "responsible"), "issue_id", "left")

    # time in state ------------------------------------------------------------
    def charged(self, grid: Grid, schemes: tuple[str, ...], defer_changes: bool = False) -> DataFrame:
        """Time-in-state rows of the scoped issues of ``schemes`` for every period of ``grid``."""
        key = grid, schemes, defer_changes
        if key in self._charged:
            return self._charged[key]
        ids = scope.scope_ids(self.pairs, *schemes, cfg=self.cfg)
        if not defer_changes:
            ids = ids.select("issue_id").distinct()
        active = timeline.active_months(ids, self.bounds, grid, defer_changes=defer_changes)
        rows = timeline.time_in_state(active, self.counts(grid), grid, self.cfg)
        if self.store_charged:
            rows = self._charged[key] = materialize(rows)
        return rows
