"""Forensic analysis of offer payloads for anomalies that hash verification does not detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import concat, expr, lit, octet_length, row_number, sha2

from hireledger.functions.payloads import (
    IRREGULAR_SHAPE,
    SALARY_TEMPLATE,
    STANDARD_SHAPE,
    TERMS,
    extract_and_filter,
    is_standard,
    with_extracted_columns,
    with_salary,
)
from hireledger.functions.times import parse_iso_timestamp, week_start
from hireledger.operators.applications import IS_SIGNED, IS_VERIFIABLE, with_candidate
from hireledger.scaling.groups import join_summary, repartition_across_cores
from hireledger.scaling.quantiles import exact_quantiles
from hireledger.sources.scratch import materialize

# The amounts by which salaries are typically raised after sealing.
USUAL_RAISES = range(50_000, 200_001, 1_000)

_SEAL_COLUMNS = ("offer_hash", "offer_payload")


def payload_row_mismatches(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the payload fields that do not match their application row.

    This detects a sealed offer copied from another candidate together with its hash, which would
    still pass verification.
    """
    # Parse payloads before the join so that only the small extracted fields are shuffled.
    parsed_offers = (
        with_extracted_columns(events.filter("offer_payload IS NOT NULL"), TERMS)
        .filter("terms IS NOT NULL")
        .withColumn("stated_time", parse_iso_timestamp("terms.offer_date"))
    )

    def build_mismatch_sql(field: str, actual: str, expected: str) -> str:
        finding = (
            f"named_struct('member_name', '{field}', 'payload_value', terms.{field})"
        )
        return f"if({expected} IS NOT NULL AND NOT {actual} <=> {expected}, {finding}, NULL)"

    row_checks = [
        build_mismatch_sql("candidate_id", "terms.candidate_id", "candidate_id"),
        build_mismatch_sql("job_id", "terms.job_id", "job_id"),
        build_mismatch_sql("offer_date", "stated_time", "offer_generated_time"),
    ]
    title_check = build_mismatch_sql("job_title", "terms.job_title", "job_title")
    return (
        parsed_offers.selectExpr(
            "event_id",
            "candidate_id",
            "struct(terms.job_title) AS terms",
            f"array({', '.join(row_checks)}) AS findings",
        )
        .join(candidates.select("candidate_id", "job_title"), "candidate_id", "left")
        .selectExpr("event_id", f"inline(concat(findings, array({title_check})))")
        .filter("member_name IS NOT NULL")
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Profile payload JSON paths and value types to detect added clauses and schema drift."""
    standard_entries = ", ".join(
        f"named_struct('json_path', '{path}', 'value_type', '{value_type}')"
        for path, value_type in STANDARD_SHAPE
    )
    # Count standard payloads under a single null entry and expand it only after aggregating.
    return (
        with_extracted_columns(
            events.filter("offer_payload IS NOT NULL"), IRREGULAR_SHAPE
        )
        .selectExpr("event_id", "explode_outer(shape) AS entry")
        .groupBy("entry")
        .agg(expr("count(*) AS payloads"), expr("min(event_id) AS first_id"))
        .selectExpr(
            "*", f"inline(if(entry IS NULL, array({standard_entries}), array(entry)))"
        )
        .groupBy("json_path", "value_type")
        .agg(expr("sum(payloads) AS payloads"), expr("min(first_id) AS first_event_id"))
    )


def payload_layouts(events: DataFrame) -> DataFrame:
    """Count non-standard payloads, which must be parsed in Python, per load week.

    A spike gives early warning that a sender has changed its format, before the checks slow down.
    """
    payload_sizes = events.filter("offer_payload IS NOT NULL").select(
        week_start("created_at").alias("load_week"),
        octet_length("offer_payload").alias("bytes"),
        is_standard().alias("is_standard"),
    )
    return payload_sizes.groupBy("load_week").agg(
        expr("count(*) AS payloads"),
        expr("count_if(NOT is_standard) AS irregular"),
        expr("sum(if(is_standard, 0, bytes)) AS irregular_bytes"),
        expr("max(bytes) AS largest_bytes"),
    )


def recover_sealed_salary(events: DataFrame, raises: range = USUAL_RAISES) -> DataFrame:
    """For each failing offer, find the salary raise that restores the stored hash when reverted."""

    def build_hash_match_sql(salary: str) -> str:
        return f"sha2(concat(template.head, STRING({salary}), template.tail), 256) = offer_hash"

    # coalesce short-circuits after a match, so the remaining amounts are not hashed.
    search_sql = (
        f"aggregate(sequence({raises[0]}L, {raises[-1]}L, {raises.step}L), BIGINT(NULL),"
        " (found, amount) ->"
        f" coalesce(found, if({build_hash_match_sql('template.salary - amount')}, amount, NULL)))"
    )
    failed_offers = extract_and_filter(
        events.filter(IS_VERIFIABLE).select("event_id", "candidate_id", *_SEAL_COLUMNS),
        f"template.salary >= 0 AND NOT {build_hash_match_sql('template.salary')}",
        SALARY_TEMPLATE,
    )
    return (
        repartition_across_cores(failed_offers, "event_id")
        .withColumn("raised_by", expr(search_sql))
        .selectExpr(
            "event_id",
            "candidate_id",
            "template.salary AS current_salary",
            "template.salary - raised_by AS sealed_salary",
            "raised_by",
        )
    )


def salary_outliers(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return offers whose salary is more than 1.5 * IQR outside the job title's quartiles."""
    offers = with_salary(events.filter("offer_payload IS NOT NULL")).filter(
        "salary_inr IS NOT NULL"
    )
    salaries = materialize(
        with_candidate(offers, candidates, "job_title").select(
            "event_id", "job_title", "salary_inr"
        )
    )
    quartiles = exact_quantiles(salaries, ["job_title"], "salary_inr", q1=0.25, q3=0.75)
    outlier_side_sql = (
        "CASE WHEN salary_inr < q1 - 1.5 * (q3 - q1) THEN 'low'"
        " WHEN salary_inr > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side"
    )
    return (
        join_summary(salaries, quartiles, ["job_title"])
        .selectExpr("event_id", "job_title", "salary_inr", "q1", "q3", outlier_side_sql)
        .filter("side IS NOT NULL")
    )


def audit_sample(
    events: DataFrame, candidates: DataFrame, draw: str, per_department: int = 25
) -> DataFrame:
    """Sample signed offers by department, with weights that sum to each department's population.

    Selects the offers with the lowest SHA-256 of `<draw>:<event_id>`, so an auditor can reproduce
    the sample with any tool. Each task keeps only its own lowest hashes before the shuffle.
    """
    population = with_candidate(events.filter(IS_SIGNED), candidates, "department")
    department_sizes = population.groupBy("department").agg(expr("count(*) AS size"))
    sample_hash = sha2(concat(lit(f"{draw}:"), expr("STRING(event_id)")), 256)
    rank_window = Window.partitionBy("department").orderBy("ticket")
    return (
        population.withColumn("ticket", sample_hash)
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {per_department}")
        .join(department_sizes, "department")
        .selectExpr(
            "event_id",
            "department",
            "candidate_id",
            "job_id",
            "ticket",
            f"size / least(size, {per_department}) AS weight",
        )
    )
