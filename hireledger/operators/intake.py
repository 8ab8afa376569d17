"""Type casting and validation of staged intake rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract_all
from pyspark.sql.types import StructField, TimestampNTZType

from hireledger.domain import APPLICATION_KEY, CHECK_RESULTS, MILESTONES, STATUSES
from hireledger.functions.joins import join_null_safe
from hireledger.functions.text import to_sql_literals
from hireledger.functions.times import parse_iso_timestamp
from hireledger.scaling.groups import join_summary
from hireledger.sources.csv import FIELD
from hireledger.sources.schemas import CANDIDATE_FIELDS, OFFER_EXPORT_SCHEMA
from hireledger.sources.scratch import materialize

_CSV_HEADER_START = "candidate_id,"

# Each rule is a tuple of (column, constraint type, SQL condition that indicates a violation).
_STATUS_RULE = (
    "verification_status",
    "allowed_values",
    f"verification_status NOT IN ({to_sql_literals(STATUSES)})",
)
_APPLICATION_RULES = (
    ("candidate_id", "not_null", "candidate_id IS NULL"),
    ("job_id", "not_null", "job_id IS NULL"),
    ("candidate_id", "foreign_key", "candidate_id IS NOT NULL AND known IS NULL"),
    _STATUS_RULE,
)
_CANDIDATE_RULES = tuple(
    (name, "not_null", f"{name} IS NULL") for name in CANDIDATE_FIELDS
)
_LOG_RULES = (
    ("result", "allowed_values", f"result NOT IN ({to_sql_literals(CHECK_RESULTS)})"),
)


def cast_applications(intake: DataFrame) -> DataFrame:
    """Parse milestone strings as timestamps and default a missing tamper flag to 0."""
    timestamps = {milestone: parse_iso_timestamp(milestone) for milestone in MILESTONES}
    return intake.withColumns(
        timestamps | {"tamper_detected": expr("nvl(tamper_detected, 0)")}
    )


def parse_intake_times(intake: DataFrame) -> DataFrame:
    """Parse each intake row's milestones as timestamps and count the values that fail to parse."""
    non_null_count = " + ".join(
        f"INT({milestone} IS NOT NULL)" for milestone in MILESTONES
    )
    return cast_applications(
        intake.withColumn("texts", expr(non_null_count))
    ).selectExpr("row_no", *MILESTONES, f"texts - ({non_null_count}) AS unreadable")


def complete_candidates(intake: DataFrame) -> DataFrame:
    """Return the staged candidates that have no null fields."""
    return intake.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in CANDIDATE_FIELDS)
    )


def deduplicate_candidates(intake: DataFrame) -> DataFrame:
    """Per candidate_id, the first waiting row that has no null."""
    detail_columns = ", ".join(
        name for name in CANDIDATE_FIELDS if name != "candidate_id"
    )
    return (
        complete_candidates(intake)
        .groupBy("candidate_id")
        .agg(expr(f"min_by(struct({detail_columns}), row_no) AS details"))
        .select("candidate_id", "details.*")
    )


def with_known_candidate(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add `known`: true if the row's candidate is in `candidates`, else null."""
    return df.join(
        candidates.selectExpr("candidate_id", "true AS known"), "candidate_id", "left"
    )


def find_application_violations(
    applications: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one row per application and violated rule, with `column_name` and `rule`."""
    return _find_rule_violations(
        with_known_candidate(applications, candidates), _APPLICATION_RULES
    ).drop("known")


def _find_rule_violations(
    df: DataFrame, rules: tuple[tuple[str, str, str], ...]
) -> DataFrame:
    has_violation = " OR ".join(f"({condition})" for _, _, condition in rules)
    checks = ", ".join(
        f"'{column}', '{rule}', {condition}" for column, rule, condition in rules
    )
    return (
        df.filter(has_violation)
        .selectExpr(
            "*", f"stack({len(rules)}, {checks}) AS (column_name, rule, broken)"
        )
        .filter("broken")
        .drop("broken")
    )


def constraint_violations(
    candidate_intake: DataFrame,
    event_intake: DataFrame,
    candidates: DataFrame,
    events: DataFrame,
    log: DataFrame,
) -> DataFrame:
    """Report all not-null, primary-key, allowed-value and foreign-key violations.

    Parquet does not enforce constraints, so this report replaces the checks a database would run.
    """
    rows_with_id = candidate_intake.filter("candidate_id IS NOT NULL")
    # Find the first occurrence of each new id so the anti join can use row_no, which is not skewed.
    first_occurrences = (
        rows_with_id.groupBy("candidate_id")
        .agg(expr("min(row_no) AS row_no"))
        .join(candidates, "candidate_id", "left_anti")
    )
    duplicate_keys = rows_with_id.join(
        first_occurrences, "row_no", "left_anti"
    ).selectExpr("row_no", "'candidate_id' AS column_name", "'primary_key' AS rule")
    # A staged application may also reference a candidate that is staged but not yet loaded.
    staged_candidates = complete_candidates(candidate_intake).selectExpr(
        "candidate_id", "'foreign_key' AS rule"
    )
    event_intake_violations = join_summary(
        find_application_violations(event_intake, candidates),
        staged_candidates.distinct(),
        ["candidate_id", "rule"],
        "left_anti",
    )
    violations = [
        (
            "candidate_intake",
            "row_no",
            _find_rule_violations(candidate_intake, _CANDIDATE_RULES),
        ),
        ("candidate_intake", "row_no", duplicate_keys),
        ("event_intake", "row_no", event_intake_violations),
        ("hiring_events", "event_id", find_application_violations(events, candidates)),
        ("verification_log", "log_id", _find_rule_violations(log, _LOG_RULES)),
    ]
    reports = (
        df.selectExpr(
            f"'{table}' AS table_name", f"{id_column} AS row_id", "column_name", "rule"
        )
        for table, id_column, df in violations
    )
    return reduce(DataFrame.union, reports)


def parse_offer_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV line into an `outcome`, with typed fields if ok and the raw text otherwise.

    Headers and empty lines are skipped. Each line is parsed independently and strictly, because a
    lenient parser would let an unbalanced quote consume later records or silently shift fields.
    """
    records = lines.filter(
        f"line_text != '' AND NOT startswith(line_text, '{_CSV_HEADER_START}')"
    )
    # Each match is anchored to the end of the previous one, so parsing stops at a malformed field.
    raw_fields = regexp_extract_all(
        expr("concat(line_text, ',')"), lit(rf"\G({FIELD}),"), 1
    )
    tamper_flag = f"values[{OFFER_EXPORT_SCHEMA.names.index('tamper_detected')}]"
    unquote_sql = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    validated = (
        records.withColumn("written", raw_fields)
        .withColumn(
            "values", expr(f"transform(written, f -> nullif({unquote_sql}, ''))")
        )
        .withColumn(
            "outcome",
            expr(
                f"CASE WHEN size(written) != {len(OFFER_EXPORT_SCHEMA)}"
                " OR array_join(written, ',') != line_text THEN 'malformed'"
                " WHEN values[0] IS NULL OR values[1] IS NULL THEN 'missing_key'"
                f" WHEN {tamper_flag} NOT IN ('0', '1') THEN 'bad_flag' ELSE 'ok' END"
            ),
        )
    )
    field_exprs = [
        f"if(outcome = 'ok', values[{index}], NULL) AS {name}"
        for index, name in enumerate(OFFER_EXPORT_SCHEMA.names)
    ]
    invalid_line = "if(outcome = 'ok', NULL, line_text) AS line_text"
    return validated.selectExpr(
        "line_no", "file_name", invalid_line, "outcome", *field_exprs
    ).withColumns({field.name: _cast_field(field) for field in OFFER_EXPORT_SCHEMA})


def with_skip_reason(
    records: DataFrame, candidates: DataFrame, events: DataFrame
) -> DataFrame:
    """Add the `reason` to skip an imported application, or null if it should be stored.

    Stored applications are first filtered to the distinct keys in the import. This avoids
    shuffling them for small imports and prevents join fan-out when both sides have duplicates.
    """
    join_key = [*APPLICATION_KEY, "application_time"]
    import_keys = materialize(records.select(join_key).distinct())
    stored_keys = materialize(
        join_null_safe(
            events.select(join_key), import_keys, join_key, "left_semi"
        ).distinct()
    )
    flagged = join_null_safe(
        records, stored_keys.selectExpr("*", "true AS stored"), join_key, "left"
    )
    _, _, has_unknown_status = _STATUS_RULE
    return with_known_candidate(flagged, candidates).selectExpr(
        *records.columns,
        "CASE WHEN known IS NULL THEN 'unknown_candidate'"
        f" WHEN {has_unknown_status} THEN 'unknown_status'"
        " WHEN stored THEN 'already_stored' END AS reason",
    )


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return parse_iso_timestamp(field.name)
    return expr(f"CAST({field.name} AS {field.dataType.simpleString()})")
