"""Row-level views of applications with candidate details and stage durations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, concat, lit

from hireledger.domain import MILESTONES, STAGES, TIME_TO_HIRE
from hireledger.functions.durations import elapsed_micros, rounded_hours
from hireledger.functions.text import abbreviate
from hireledger.scaling.numbering import with_row_number
from hireledger.sources.schemas import CANDIDATE_DETAILS, OFFER_EXPORT_SCHEMA

# SQL predicates on an application row.
IS_SIGNED = "offer_signed_time IS NOT NULL"
IS_HIRE = f"application_time IS NOT NULL AND {IS_SIGNED}"
IS_VERIFIABLE = f"{IS_SIGNED} AND offer_hash IS NOT NULL"
IS_COMPLETE = " AND ".join(f"{milestone} IS NOT NULL" for milestone in MILESTONES)
IS_IN_ORDER = " AND ".join(f"{stage.start} <= {stage.end}" for stage in STAGES)
IS_MISORDERED = " OR ".join(f"{stage.end} < {stage.start}" for stage in STAGES)
IS_VERIFIED = "verification_status = 'verified'"
IS_FLAGGED = "tamper_detected = 1"

STAGE_HOURS = [stage.hours_column for stage in STAGES]


def with_candidate(
    events: DataFrame, candidates: DataFrame | None, *columns: str
) -> DataFrame:
    """Join the given candidate columns, dropping rows with no matching candidate.

    There is no broadcast hint because the candidates table grows with applications. Spark
    broadcasts it while it is small, and otherwise shuffles and splits skewed partitions.

    Pass None for `candidates` if the columns are already present, so views can share one join.
    """
    if candidates is None:
        return events
    return events.join(candidates.select("candidate_id", *columns), "candidate_id")


def with_tth_micros(events: DataFrame) -> DataFrame:
    """Add `tth`, the microseconds from application to signing."""
    return events.withColumn(
        "tth", elapsed_micros(TIME_TO_HIRE.start, TIME_TO_HIRE.end)
    )


def hires(events: DataFrame) -> DataFrame:
    """Return signed applications that have an application time, with `tth` in microseconds."""
    return with_tth_micros(events.filter(IS_HIRE))


def with_stage_durations(events: DataFrame) -> DataFrame:
    """Add the four stage durations and time-to-hire in hours, rounded to two decimals."""
    spans = (*STAGES, TIME_TO_HIRE)
    return events.withColumns(
        {s.hours_column: rounded_hours(s.start, s.end) for s in spans}
    )


def stage_durations(events: DataFrame) -> DataFrame:
    """Return stage hours per application. Missing timestamps yield null; negatives are kept."""
    return with_stage_durations(events).select(
        "event_id", *STAGE_HOURS, "time_to_hire_hours"
    )


def time_to_hire(events: DataFrame, candidates: DataFrame | None) -> DataFrame:
    """Build the detail view: all applications, signed or not, with candidate details and durations."""
    enriched = with_candidate(events, candidates, "name", "job_title", "department")
    return with_stage_durations(enriched).select(
        "event_id",
        "candidate_id",
        "name",
        "job_title",
        "department",
        "job_id",
        *MILESTONES,
        *STAGE_HOURS,
        "time_to_hire_hours",
        "offer_hash",
        "verification_status",
        "tamper_detected",
    )


def signed_hires(detail: DataFrame) -> DataFrame:
    """Filter to signed rows regardless of status, since a tampered offer still counts as a hire."""
    return detail.filter(IS_SIGNED)


def complete_stage_durations(detail: DataFrame) -> DataFrame:
    """Return stage hours for rows that have all five milestones."""
    return detail.filter(IS_COMPLETE).select("event_id", *STAGE_HOURS)


def hire_points(detail: DataFrame) -> DataFrame:
    """One point per hire for a plot of time-to-hire over application time."""
    return signed_hires(detail).select(
        "event_id",
        "application_time",
        "time_to_hire_hours",
        "department",
        "name",
        "job_title",
        "verification_status",
    )


def application_listing(detail: DataFrame) -> DataFrame:
    """Number all applications by ascending time-to-hire, with nulls last."""
    listing = detail.select(
        "event_id",
        "candidate_id",
        "name",
        "department",
        "job_title",
        "application_time",
        "offer_signed_time",
        "time_to_hire_hours",
        "verification_status",
    )
    order_by = [asc_nulls_last("time_to_hire_hours"), "event_id"]
    return with_row_number(listing, order_by, "list_position")


def signed_offer_roster(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return verifiable offers, numbered by candidate name, with a display label for selection."""
    offer_columns = ["offer_hash", "offer_payload", "verification_status"]
    enriched = with_candidate(events.filter(IS_VERIFIABLE), candidates, "name")
    numbered = with_row_number(
        enriched.select("event_id", "candidate_id", "name", *offer_columns),
        ["name", "event_id"],
        "list_position",
    )
    label = concat("name", lit(" ("), abbreviate("candidate_id", 8), lit(")")).alias(
        "label"
    )
    return numbered.select(
        "list_position", "event_id", "candidate_id", "name", label, *offer_columns
    )


def offer_events(events: DataFrame, candidates: DataFrame | None) -> DataFrame:
    """Return applications with payloads and candidate details in the inter-office export schema."""
    return with_candidate(events, candidates, *CANDIDATE_DETAILS).select(
        *OFFER_EXPORT_SCHEMA.names
    )
