"""Audit a load's data quality during the write, and reject bad loads before they commit.

The quality report only finds violations after they are stored and have skewed the KPIs. Here they
are counted as observed metrics on the write, with no extra scan, and evaluated before the commit.
Each load is compared with fixed thresholds and with previous loads' audits, never with their rows.
"""

import math
from collections.abc import Mapping
from datetime import datetime
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from hireledger.functions.times import time_literal
from hireledger.operators.quality import ROW_QUALITY_CHECKS
from hireledger.sources.literals import create_literal_df
from hireledger.sources.markers import Receipt
from hireledger.sources.observing import write_with_metrics
from hireledger.sources.store import Store

REJECTED_LOADS = "refused_loads"

# A rate is anomalous if it exceeds the baseline by both this factor and this many standard errors.
ANOMALY_FACTOR = 1.25
ANOMALY_STANDARD_ERRORS = 3

_LOADS = "loads"
_AUDIT_SCHEMA = (
    "fault STRING, loaded LONG, faulty LONG, pct DOUBLE, usual_pct DOUBLE, limit_pct DOUBLE,"
    " verdict STRING"
)


class LoadRejectedError(ValueError):
    """Raised when a load is rejected before commit, leaving the core tables unchanged."""


class Share(NamedTuple):
    """A fault rate: the number of rows failing a check out of the rows loaded."""

    faulty: int = 0
    loaded: int = 0

    @property
    def pct(self) -> float | None:
        return 100 * self.faulty / self.loaded if self.loaded else None

    def verdict(self, baseline: "Share", limit_pct: float | None) -> str:
        """Classify the rate as `over_limit`, `unusual` or `ok`. The limit is inclusive."""
        if (
            limit_pct is not None
            and 100 * self.faulty > Fraction(str(limit_pct)) * self.loaded
        ):
            return "over_limit"
        if (
            not self.loaded
            or not baseline.loaded
            or self.pct <= ANOMALY_FACTOR * baseline.pct
        ):
            return "ok"
        pooled = Share(self.faulty + baseline.faulty, self.loaded + baseline.loaded).pct
        std_error = math.sqrt(
            pooled * (100 - pooled) * (1 / self.loaded + 1 / baseline.loaded)
        )
        return (
            "unusual"
            if self.pct - baseline.pct > ANOMALY_STANDARD_ERRORS * std_error
            else "ok"
        )


def append_audited(
    store: Store,
    events: DataFrame,
    as_of: datetime,
    limits: Mapping[str, float],
    receipt: Receipt | None = None,
) -> DataFrame:
    """Append applications and one `load_audits` row per quality check in a single commit.

    `limits` maps check names to the maximum percentage of rows allowed to fail. Exceeding a limit
    raises `LoadRejectedError`, which also aborts any enclosing transaction, and the audit is
    written to `refused_loads` instead. Anomalous loads within the limits are accepted. If `receipt`
    is already committed, the append and audit are skipped. Returns the inserted applications.
    """
    if unknown := sorted(limits.keys() - ROW_QUALITY_CHECKS.keys()):
        raise ValueError(
            f"no limit can be set for {unknown}; choose from {list(ROW_QUALITY_CHECKS)}"
        )
    with store.transaction() as txn:
        append = partial(txn.events.append, receipt=receipt)
        if txn.events.current().has(receipt):
            return append(events)
        count_exprs = {
            check: f"count_if({condition})"
            for check, condition in ROW_QUALITY_CHECKS.items()
        }
        inserted, metrics = write_with_metrics(
            events, append, loaded="count(*)", **count_exprs
        )

        baselines = baseline_fault_rates(txn)
        audit_rows = []
        breaches = []
        for check in ROW_QUALITY_CHECKS:
            rate, baseline = Share(metrics[check], metrics["loaded"]), baselines.get(
                check, Share()
            )
            limit = float(limits[check]) if check in limits else None
            verdict = rate.verdict(baseline, limit)
            stats = rate.loaded, rate.faulty, rate.pct, baseline.pct, limit
            audit_rows.append((check, *stats, verdict))
            if verdict == "over_limit":
                breaches.append(f"{rate.faulty} of {rate.loaded} rows are {check}")

        load_number = txn.load_audits.current().receipts.get(_LOADS, 0) + 1
        metadata_exprs = (
            f"{load_number}L AS load",
            f"{time_literal(as_of)} AS loaded_at",
        )
        audit = (
            create_literal_df(store.spark, audit_rows, _AUDIT_SCHEMA)
            .selectExpr(*metadata_exprs, "*")
            .coalesce(1)
        )
        if breaches:
            txn.table(REJECTED_LOADS).append(audit.drop("load"))
            raise LoadRejectedError(
                f"the load is over its limits: {', '.join(breaches)}"
            )
        txn.load_audits.append(audit, Receipt(_LOADS, load_number))
    return inserted


def baseline_fault_rates(store: Store) -> dict[str, Share]:
    """Return the fault rate for each check across all audited loads that were accepted."""
    if not store.load_audits.exists():
        return {}
    totals = store.load_audits.read().groupBy("fault").sum("faulty", "loaded").collect()
    return {check: Share(*counts) for check, *counts in totals}
