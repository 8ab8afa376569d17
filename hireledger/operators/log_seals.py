"""Audit log seals: checksums that detect modified, deleted or inserted entries.

The log is the only evidence of a rewritten offer hash, so it is an attacker's next target.
A segment holds the entries of one day within one id range. Its digest is the SHA-256 of their
sorted hashes, so it covers every value but is independent of file layout, row order and
partitioning. As a result, seals stay valid after compaction, a day of any size is distributed
across tasks, and each finding identifies the id range to investigate.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hireledger.sources.schemas import SCHEMAS

# A segment spans 2 ** SEGMENT_BITS ids. Ids are unique, so this bounds the size of collect_list.
SEGMENT_BITS = 12
SEGMENT_KEY = ("day", "segment")


def segment_seals(log: DataFrame) -> DataFrame:
    """Compute the entry count, id range and digest per `day` (including null) and `segment`."""
    # Length-prefix each value so it cannot be confused with null or part of an adjacent field.
    encoded_fields = (
        f"nvl(concat(octet_length(STRING({name})), ':', STRING({name})), '-')"
        for name in SCHEMAS["verification_log"].names
    )
    hashed = log.selectExpr(
        "DATE(verified_at) AS day",
        f"shiftright(log_id, {SEGMENT_BITS}) AS segment",
        "log_id",
        f"sha2(concat({', '.join(encoded_fields)}), 256) AS entry",
    )
    return hashed.groupBy(*SEGMENT_KEY).agg(
        expr("count(*) AS entries"),
        expr("min(log_id) AS first_log_id"),
        expr("max(log_id) AS last_log_id"),
        expr("sha2(array_join(sort_array(collect_list(entry)), ''), 256) AS digest"),
    )


def seal_findings(log: DataFrame, seals: DataFrame, sealed_until: date) -> DataFrame:
    """Compare the log with its seals, returning both entry counts and a `finding` per segment.

    A sealed segment is `intact`, `altered`, `shrunk`, `grown` or `missing`. An unsealed segment is
    `open` if its day is after `sealed_until`, and `backdated` otherwise.
    """
    id_columns = "first_log_id", "last_log_id"
    stored_seals = seals.selectExpr(
        *SEGMENT_KEY,
        *id_columns,
        "entries AS sealed_entries",
        "digest AS sealed_digest",
    )
    max_columns = "last_log_id", "sealed_entries", "entries", "sealed_digest", "digest"
    finding_sql = (
        "CASE WHEN digest = sealed_digest THEN 'intact' WHEN digest IS NULL THEN 'missing'"
        f" WHEN sealed_digest IS NULL THEN if(day > DATE'{sealed_until}', 'open', 'backdated')"
        " WHEN entries < sealed_entries THEN 'shrunk' WHEN entries > sealed_entries THEN 'grown'"
        " ELSE 'altered' END AS finding"
    )
    return (
        stored_seals.unionByName(segment_seals(log), allowMissingColumns=True)
        .groupBy(*SEGMENT_KEY)
        .agg(
            expr("min(first_log_id) AS first_log_id"),
            *(F.max(c).alias(c) for c in max_columns),
        )
        .fillna(0, ["sealed_entries", "entries"])
        .selectExpr(*SEGMENT_KEY, *id_columns, "sealed_entries", "entries", finding_sql)
    )
