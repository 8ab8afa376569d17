"""Hiring domain definitions: milestones, stages, statuses and decision thresholds."""

from typing import NamedTuple

MILESTONES = (
    "application_time",
    "shortlist_time",
    "interview_time",
    "offer_generated_time",
    "offer_signed_time",
)

# Milestone names used in the message feed, in the same order as MILESTONES.
MILESTONE_NAMES = (
    "application_submitted",
    "shortlisted",
    "interview_completed",
    "offer_generated",
    "offer_signed",
)


class MilestoneInterval(NamedTuple):
    """The interval between two milestones."""

    name: str
    hours_column: str
    start: str
    end: str


STAGES = (
    MilestoneInterval(
        "shortlist", "hours_to_shortlist", "application_time", "shortlist_time"
    ),
    MilestoneInterval(
        "interview", "hours_to_interview", "shortlist_time", "interview_time"
    ),
    MilestoneInterval(
        "offer", "hours_to_offer", "interview_time", "offer_generated_time"
    ),
    MilestoneInterval(
        "sign", "hours_to_sign", "offer_generated_time", "offer_signed_time"
    ),
)
TIME_TO_HIRE = MilestoneInterval(
    "tth", "time_to_hire_hours", "application_time", "offer_signed_time"
)

# Composite key that identifies an application in the message feed and the audit log.
APPLICATION_KEY = ["candidate_id", "job_id"]

STATUSES = ("pending", "verified", "tampered", "not_signed")
CHECK_RESULTS = ("PASS", "FAIL")

# Decision thresholds.
SLA_HOURS = 168
SLOW_HIRE_HOURS = 720
FRESHNESS_HOURS = 48
LATE_HOURS = 48
SIGNING_HOURS = 72
MIN_SIGNED_PCT = 80
MIN_VERIFIED_PCT = 100

DEFAULT_ISSUER = "EXAMPLE-HR"
