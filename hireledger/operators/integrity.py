"""Offer sealing and hash verification.

A seal is an unkeyed hash stored alongside its payload. It detects changes to the payload unless
the hash is rewritten too; the audit log covers that case.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hireledger.domain import APPLICATION_KEY, DEFAULT_ISSUER
from hireledger.functions.payloads import (
    SEAL,
    TERMS,
    extract_and_filter,
    with_payload,
    with_extracted_columns,
    with_seal,
)
from hireledger.functions.text import abbreviate
from hireledger.operators.applications import IS_FLAGGED, IS_SIGNED, IS_VERIFIABLE
from hireledger.scaling.groups import join_summary
from hireledger.sources.scratch import materialize

# Application columns that are updated when an offer is recorded.
OFFER_COLUMNS = (
    "offer_generated_time",
    "offer_signed_time",
    "offer_payload",
    "offer_hash",
    "verification_status",
)

_DISPLAYED_HASH_LENGTH = 16
_HASH_MATCHES = "seal <=> offer_hash"


def validate_drafts(drafts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the candidate's job title and any validation error (`obstacle`) that prevents sealing."""
    required_columns = ("candidate_id", "job_id", "salary_inr", "offer_generated_time")
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in required_columns
    )
    titles = candidates.selectExpr("candidate_id", "job_title", "true AS known")
    return drafts.join(titles, "candidate_id", "left").selectExpr(
        *drafts.columns,
        "job_title",
        f"CASE {null_checks} WHEN known IS NULL THEN 'unknown_candidate' END AS obstacle",
    )


def seal_offers(terms: DataFrame, issuer: str = DEFAULT_ISSUER) -> DataFrame:
    """Add each offer's payload, hash (signed offers only) and verification status."""
    return with_payload(terms, issuer).selectExpr(
        "* EXCEPT (seal)",
        f"if({IS_SIGNED}, seal, NULL) AS offer_hash",
        f"if({IS_SIGNED}, 'verified', 'not_signed') AS verification_status",
    )


def draft_outcomes(validated_drafts: DataFrame, events: DataFrame) -> DataFrame:
    """Add each validated draft's `outcome` and, if it will be recorded, its target `event_id`.

    The target is the application's latest row. The latest signed draft is selected for each
    application, falling back to the latest draft if none is signed.
    """
    targets = events.groupBy(*APPLICATION_KEY).agg(
        F.expr("max(event_id) AS target"),
        F.expr(f"max_by({IS_SIGNED} OR offer_hash IS NOT NULL, event_id) AS locked"),
    )
    selected_drafts = (
        validated_drafts.filter("obstacle IS NULL")
        .groupBy(*APPLICATION_KEY)
        .agg(
            F.expr(
                f"nvl(max(if({IS_SIGNED}, draft_id, NULL)), max(draft_id)) AS winner"
            )
        )
    )
    outcome = F.expr(
        "CASE WHEN obstacle IS NOT NULL THEN 'unusable' WHEN target IS NULL THEN 'no_application'"
        " WHEN locked THEN 'locked' WHEN draft_id != winner THEN 'superseded' ELSE 'recorded' END"
    )
    return (
        join_summary(
            validated_drafts,
            selected_drafts.join(targets, APPLICATION_KEY),
            APPLICATION_KEY,
            "left",
        )
        .withColumn("outcome", outcome)
        .withColumn("event_id", F.expr("if(outcome = 'recorded', target, NULL)"))
        .select(*validated_drafts.columns, "outcome", "event_id")
    )


def with_offers(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Apply sealed offers to applications by `event_id` and return only the changed rows."""
    return (
        events.join(
            offers.select("event_id", struct(*OFFER_COLUMNS).alias("offer")), "event_id"
        )
        .filter(
            " OR ".join(
                f"{name} IS DISTINCT FROM offer.{name}" for name in OFFER_COLUMNS
            )
        )
        .withColumns({name: col(f"offer.{name}") for name in OFFER_COLUMNS})
        .select(*events.columns)
    )


def with_hash_check(events: DataFrame) -> DataFrame:
    """Return signed, hashed offers with `expected_hash`, `actual_hash` and `result`.

    A null or invalid payload fails with a null actual hash. Requires no shuffle.
    """
    return with_seal(events.filter(IS_VERIFIABLE)).selectExpr(
        "* EXCEPT (seal)",
        "offer_hash AS expected_hash",
        "seal AS actual_hash",
        f"if({_HASH_MATCHES}, 'PASS', 'FAIL') AS result",
    )


def verify_offers(events: DataFrame) -> DataFrame:
    """Recompute the hash of every signed, hashed offer and return the verification results."""
    return with_hash_check(events).select(
        "event_id", "candidate_id", "job_id", "expected_hash", "actual_hash", "result"
    )


def suspect_offers(events: DataFrame) -> DataFrame:
    """Return offers that fail verification or are flagged, with the `reason` and `actual_hash`."""
    reason_sql = (
        f"CASE WHEN {IS_VERIFIABLE} AND seal IS NULL THEN 'unreadable'"
        f" WHEN {IS_VERIFIABLE} AND seal != offer_hash THEN 'altered'"
        f" WHEN {IS_FLAGGED} THEN 'flagged' END"
    )
    output_columns = ("event_id", *APPLICATION_KEY, "offer_hash", "offer_payload")
    offers = events.filter(f"({IS_VERIFIABLE}) OR {IS_FLAGGED}")
    offers = offers.select(*output_columns, "offer_signed_time", "tamper_detected")
    suspects = extract_and_filter(offers, f"{reason_sql} IS NOT NULL", SEAL)
    return suspects.selectExpr(
        *output_columns, "seal AS actual_hash", f"{reason_sql} AS reason"
    )


def with_short_hashes(checks: DataFrame) -> DataFrame:
    """Truncate the expected and actual hashes for display."""
    hash_columns = ("expected_hash", "actual_hash")
    return checks.withColumns(
        {name: abbreviate(name, _DISPLAYED_HASH_LENGTH) for name in hash_columns}
    )


def failed_verifications(events: DataFrame) -> DataFrame:
    """Return signed, hashed offers that fail verification, so they can be frozen and escalated."""
    keys = ("event_id", *APPLICATION_KEY)
    offers = events.filter(IS_VERIFIABLE).select(*keys, "offer_hash", "offer_payload")
    failed_offers = extract_and_filter(offers, f"NOT {_HASH_MATCHES}", SEAL)
    hash_exprs = ("offer_hash AS expected_hash", "seal AS actual_hash")
    return with_short_hashes(failed_offers.selectExpr(*keys, *hash_exprs))


def verify_and_count(events: DataFrame) -> DataFrame:
    """Verify offers and return the `verification_tally` counts, scanning payloads only once."""
    checked_count = events.filter(IS_VERIFIABLE).selectExpr("count(*)").scalar()
    failed_count = failed_verifications(events).selectExpr("count(*) AS failed")
    return failed_count.withColumn("checked", checked_count).selectExpr(
        "checked", "checked - failed AS passed", "failed"
    )


def verification_tally(checks: DataFrame) -> DataFrame:
    """Count the checked, passed and failed offers."""
    return checks.selectExpr(
        "count(*) AS checked",
        "count_if(result = 'PASS') AS passed",
        "count_if(result = 'FAIL') AS failed",
    )


def verify_selected_offers(
    requests: DataFrame, events: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the requested candidates' offer terms with the stored and recomputed hashes."""
    requested_candidates = candidates.select("candidate_id", "name").join(
        requests.select("candidate_id").distinct(), "candidate_id"
    )
    offers = join_summary(
        events.filter(IS_VERIFIABLE), requested_candidates, ["candidate_id"]
    )
    offers = offers.select(
        "event_id", "candidate_id", "name", "offer_hash", "offer_payload"
    )
    return with_extracted_columns(materialize(offers), SEAL, TERMS).selectExpr(
        "event_id",
        "candidate_id",
        "name",
        "terms.job_title",
        "terms.salary_inr",
        "terms.offer_date",
        "offer_hash AS stored_hash",
        "seal AS recomputed_hash",
        f"{_HASH_MATCHES} AS hash_match",
    )


def labels_contradict(pass_condition: str) -> str:
    """Build a SQL predicate that is true when the stored labels contradict `pass_condition`."""
    return (
        f"if({pass_condition}, verification_status IS DISTINCT FROM 'verified',"
        " verification_status IS DISTINCT FROM 'tampered' OR tamper_detected IS DISTINCT FROM 1)"
    )


def status_corrections(events: DataFrame) -> DataFrame:
    """Re-verify offers and return the applications whose labels change, with corrected values.

    Each row also has `previous_status`, `previous_flag` and a `reason` describing the payload:
    intact, altered or unreadable. A pass sets the status to verified but never clears the flag.
    """
    label_exprs = {
        "verification_status": f"if({_HASH_MATCHES}, 'verified', 'tampered')",
        "tamper_detected": f"if({_HASH_MATCHES}, tamper_detected, 1)",
        "reason": f"if({_HASH_MATCHES}, 'intact', nvl2(seal, 'altered', 'unreadable'))",
    }
    previous_labels = (
        "verification_status AS previous_status",
        "tamper_detected AS previous_flag",
    )
    return (
        extract_and_filter(
            events.filter(IS_VERIFIABLE), labels_contradict(_HASH_MATCHES), SEAL
        )
        .selectExpr("*", *previous_labels)
        .withColumns({name: F.expr(expr) for name, expr in label_exprs.items()})
        .drop("seal")
    )


def status_label_audit(events: DataFrame) -> DataFrame:
    """Count rows by stored labels and recomputed outcome to show false negatives and positives."""
    masked_events = events.withColumn(
        "offer_payload", F.expr(f"if({IS_VERIFIABLE}, offer_payload, NULL)")
    )
    outcome = F.expr(
        "CASE WHEN offer_signed_time IS NULL THEN 'unsigned'"
        " WHEN offer_hash IS NULL THEN 'unhashed'"
        " WHEN seal IS NULL THEN 'unreadable'"
        " WHEN seal = offer_hash THEN 'intact' ELSE 'altered' END AS outcome"
    )
    return (
        with_seal(masked_events)
        .groupBy("verification_status", "tamper_detected", outcome)
        .agg(F.expr("count(*) AS row_count"))
    )
