"""The default metric dictionary, published when a team does not provide its own."""

from pyspark.sql import DataFrame, SparkSession

from hireledger import domain
from hireledger.sources.literals import create_literal_df
from hireledger.sources.schemas import SCHEMAS

_COMMON_METADATA = {"source_table": "hiring_events", "refresh": "every run"}
_SPEED_METADATA = _COMMON_METADATA | {
    "source_columns": "application_time, offer_signed_time",
    "event_chain": "application > signature",
    "owner": "Analytics",
    "unit": "hours",
}
_TRUST_METADATA = _COMMON_METADATA | {
    "event_chain": "offer > seal > check",
    "owner": "Compliance",
}

METRICS = {
    "avg_tth_hours": {
        **_SPEED_METADATA,
        "definition": "How long a hire takes on average.",
        "formula": "total hours of all hires over their number",
        "decision": f"Above {domain.SLA_HOURS}: look for the stage where hires wait.",
    },
    "median_tth_hours": {
        **_SPEED_METADATA,
        "definition": "The wait that half of all hires stay under.",
        "formula": "middle value of the hours of all hires",
        "decision": "Well below the mean: a few stalled hires are to blame.",
    },
    "fastest_hrs": {
        **_SPEED_METADATA,
        "definition": "The quickest hire on record.",
        "formula": "least of the hours of all hires",
        "decision": "Shows what is possible when targets are set.",
    },
    "slowest_hrs": {
        **_SPEED_METADATA,
        "definition": "The longest hire on record.",
        "formula": "greatest of the hours of all hires",
        "decision": f"Above {domain.SLOW_HIRE_HOURS}: find out what held that hire up.",
    },
    "signed_pct": {
        **_COMMON_METADATA,
        "source_columns": "offer_signed_time",
        "event_chain": "application > signature",
        "owner": "Recruiting",
        "unit": "percent",
        "definition": "The share of applications that end in a signature.",
        "formula": "signed applications over all applications",
        "decision": f"Below {domain.MIN_SIGNED_PCT}: find the step that loses candidates.",
    },
    "verified_pct": {
        **_TRUST_METADATA,
        "source_columns": "verification_status",
        "unit": "percent",
        "definition": "The share of applications, signed or not, that are labelled verified.",
        "formula": "verified applications over all applications",
        "decision": f"Below {domain.MIN_VERIFIED_PCT}: account for the others to compliance.",
    },
    "tampered_count": {
        **_TRUST_METADATA,
        "source_columns": "tamper_detected",
        "unit": "offers",
        "definition": "The offers flagged as changed after sealing.",
        "formula": "applications whose tamper flag is 1",
        "decision": "Above 0: put those offers on hold and trace the change.",
    },
}


def default_dictionary(spark: SparkSession) -> DataFrame:
    schema = SCHEMAS["metric_dictionary"]
    entries = ({"metric_name": name, **entry} for name, entry in METRICS.items())
    return create_literal_df(
        spark, [tuple(map(entry.get, schema.names)) for entry in entries], schema
    )
