"""Generate small tables that cover the jobs' edge cases.

All people, addresses and offers are synthetic, and the malformed text is intentional.
Values are drawn from short lists, so ties, boundary values and duplicate keys are common. About a
third of the rows in each table share one hot key.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from hireledger.domain import MILESTONE_NAMES, MILESTONES, STATUSES
from hireledger.sources.schemas import OFFER_EXPORT_SCHEMA, SCHEMAS
from tests.by_hand import parse_payload, compute_seal

TICK = timedelta(microseconds=1)

# New Year, Mondays, both DST transitions, and times on and outside the reporting period's bounds.
START_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31T23:50:00",
        "2024-08-20T10:00:00",
        "2024-10-01T00:00:00",
        "2024-11-03T01:30:00",
        "2024-12-23T06:00:00",
        "2024-12-31T23:59:59.999999",
        "2025-01-01T00:00:00",
        "2025-01-03T00:00:00",
        "2025-01-06T00:00:00",
        "2025-02-01T00:00:00",
        "2025-03-02T00:00:00",
        "2025-03-09T02:30:00.250",
        "2025-03-25T00:00:00",
        "2025-03-29T00:00:00",
        "2025-04-01T00:00:00",
        "2025-04-03T12:00:00",
    )
]
# Rounding ties and decision thresholds, plus values one microsecond above or below some of them.
DELAYS = [
    *(timedelta(seconds=seconds) for seconds in (0, 18, -18, 54, 180, 540, -7200)),
    *(timedelta(hours=hours) for hours in (0.5, 6, 24, 24, 42, 42, 48, 72, 168, 720)),
    *(timedelta(hours=hours) + TICK for hours in (0.5, 48, 72, 168)),
    timedelta(seconds=18) - TICK,
]
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'say "hi", then',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn\r\n",
    "Café",
    "Café",
    "\U0001f600 grin",
    "\uff5e wide",
    "#hash",
    "$1 \t\b\f\x01\x7f/",
    "\ufeffmark ",
]
EMAILS = [
    "ann@mail.example",
    " ANN@mail.example ",
    "anna@mail.example",
    "annn@mail.example",
    "nan@mail.example",
    "ann@mail.exampl",
    "Ánn@mail.example",
    "ánn@mail.example",
    "\U0001f600nn@mail.example",
    "annmail.example",
    "@",
    "a@",
    "n/a",
    "",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2025-01-02",
    "2025-01-02T03:04",
    " 2025-01-02T03:04:05",
    "2025-01-02T03:04:05\n",
    "2025-01-02t03:04:05",
    "2025-01-02  03:04:05",
    "2025-01-02T24:00:00",
    "2025-01-02T03:04:60",
    "2025-02-29T03:04:05",
    "2024-02-29T03:04:05",
    "2025-13-02T03:04:05",
    "0000-01-02T03:04:05",
    "0001-01-02T03:04:05",
    "1582-10-10 03:04:05",
    "9999-12-30T23:59:59.999999",
    "2025-01-02T03:04:05.",
    "2025-01-02T03:04:05.1",
    "2025-01-02T03:04:05.12345",
    "2025-01-02T03:04:05.1234567",
    "2025-01-02T03:04:05Z",
    "2025-01-02T03:04:05+05:30",
    "2025-01-02 03:04:05.5-00:45",
    "2025-01-02T03:04:05+18:00",
    "2025-01-02T03:04:05-18:01",
    "2025-01-02T03:04:05+05:60",
    "2025-01-02T03:04:05+0530",
    "2025-03-09T02:30:00",
    "\u0662025-01-02T03:04:05",
]
RAW_PAYLOADS = [
    None,
    "",
    " ",
    "{bad",
    "{'single': 1}",
    "null",
    "true",
    "17",
    '"text"',
    "[]",
    '[1, [2.50, {"a.b": -0}], 1E3, 2e-5, 1e16, 1e999]',
    "{}",
    '{"": {"": null}, "salary_inr": NaN, "z": -Infinity}',
    '{"inner": {"salary_inr": 5}, "\\ud83d\\ude00": 1, "\\uff5e": 2}',
]
SALARIES = [
    0,
    70_000,
    900_000,
    1_000_000,
    1_000_000,
    1_100_000,
    1_250_000,
    -5,
    2**40,
    2**63 - 1,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    events = generator.events()
    return {
        "candidates": generator.candidates,
        "hiring_events": events,
        "verification_log": generator.log(events),
        "metric_snapshots": generator.snapshots(),
        "metric_dictionary": generator.dictionary(),
        "candidate_intake": generator.candidate_intake(),
        "event_intake": generator.event_intake(),
        "offer_drafts": generator.drafts(),
        "milestone_feed": generator.feed(),
        "offer_csv_lines": generator.csv_lines(),
        "verification_requests": generator.numbered(
            "request_id",
            [{"candidate_id": generator.maybe(generator.person())} for _ in range(40)],
        ),
    }


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.ids = ["hot", "", "C-1", " c-1", "\U0001f600-long-candidate-id"]
        self.ids += [f"c-{i}" for i in range(55)]
        self.candidates = [self.registration(candidate_id) for candidate_id in self.ids]
        self.titles = {row["candidate_id"]: row["job_title"] for row in self.candidates}

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random() < null_rate else value

    def mostly(self, default, alternatives: list, alternative_rate: float = 0.25):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def numbered(self, id_column: str, rows: list[dict], step: int = 3) -> list[dict]:
        row_ids = self.sample(range(-5 * step, 2 * len(rows) * step, step), len(rows))
        return [row | {id_column: row_id} for row, row_id in zip(rows, row_ids)]

    def moment(self) -> datetime:
        return self.choice(START_TIMES) + self.mostly(timedelta(), DELAYS, 0.6)

    def person(self) -> str:
        return self.mostly(self.choice([*self.ids, "unknown", "HOT"]), ["hot"], 0.15)

    def pair(self) -> dict:
        job_id = self.choice(["JOB-1", "JOB-1", "JOB-2", "job-2", "", 'JOB "é"'])
        candidate_id, job_id = self.mostly(
            (self.person(), job_id), [("hot", "JOB-1")], 0.3
        )
        return {"candidate_id": candidate_id, "job_id": job_id}

    def registration(self, candidate_id: str) -> dict:
        return {
            "candidate_id": candidate_id,
            "name": self.mostly(
                self.choice(["Ann Lee", " ann LEE", "Bo", "Cy"]), EDGE_CASE_TEXTS, 0.6
            ),
            "email": self.mostly(f"p{self.randrange(90)}@mail.example", EMAILS, 0.5),
            "job_id": self.choice(["JOB-1", "JOB-2", "job-2", ""]),
            "job_title": self.mostly(
                self.choice(["Analyst", "Welder"]), EDGE_CASE_TEXTS, 0.4
            ),
            "department": self.mostly(
                "Data", ["data", "Data ", "Design", "Design", ""], 0.5
            ),
            "created_at": self.maybe(self.moment()),
        }

    def offer(self, row: dict) -> dict:
        terms = {
            "candidate_id": self.mostly(row["candidate_id"], self.ids, 0.1),
            "job_id": self.mostly(row["job_id"], ["JOB-9", 9, None], 0.1),
            "job_title": self.mostly(
                self.titles.get(row["candidate_id"], "?"), EDGE_CASE_TEXTS, 0.1
            ),
            "salary_inr": self.mostly(
                self.choice(SALARIES), [2**63, 1e6, "1000", True], 0.1
            ),
            "offer_date": self.mostly(
                (row["offer_generated_time"] or START_TIMES[0]).isoformat(),
                TIMESTAMP_STRINGS,
                0.15,
            ),
            "issuer": "EXAMPLE-HR",
        }
        terms |= self.mostly(
            {}, [{"terms": {"b": [0.125, {"a": None}], "salary_inr": 1}}], 0.15
        )
        digest = compute_seal(terms)
        if type(terms["salary_inr"]) is int:
            terms["salary_inr"] += self.mostly(
                0, [49_000, 50_000, 77_000, 77_500, 200_000]
            )
        json_text = json.dumps(terms)
        payload_variants = [
            json.dumps(terms, separators=(",", ":")),
            json.dumps(terms, ensure_ascii=False),
            json.dumps(dict(reversed(terms.items())), indent=1),
            f" {json_text}\n",
            f"{json_text} x",
            json_text[:-9],
            json_text.replace("-HR", "\\u002dHR"),
            json_text.replace("\\u00e9", "\\u00E9"),
            json_text.replace("{", '{"salary_inr": 1, ', 1),
            f'{json_text[:-1]}, "job_id": "again"}}',
            self.choice(RAW_PAYLOADS),
            self.choice(RAW_PAYLOADS),
            self.choice(RAW_PAYLOADS),
        ]
        payload = self.mostly(json_text, payload_variants, 0.5)
        hash_variants = [
            None,
            None,
            "",
            digest.upper(),
            digest[:9],
            compute_seal(parse_payload(payload)),
        ]
        return {
            "offer_payload": payload,
            "offer_hash": self.mostly(digest, hash_variants),
        }

    def application(self) -> dict:
        row = self.pair()
        event_time = self.choice(START_TIMES)
        milestones_reached = self.mostly(5, [0, 1, 2, 3, 4])
        for index, name in enumerate(MILESTONES):
            row[name] = (
                self.maybe(event_time, 0.07) if index < milestones_reached else None
            )
            event_time += self.choice(DELAYS)
        return (
            row
            | self.offer(row)
            | {
                "verification_status": self.mostly(
                    self.choice(STATUSES), [None, "Verified", ""], 0.1
                ),
                "tamper_detected": self.mostly(0, [1, 1, None, 2]),
                "created_at": self.maybe(self.moment()),
            }
        )

    def events(self) -> list[dict]:
        rows = [self.application() for _ in range(330)]
        return self.numbered("event_id", rows + self.sample(rows, 20), step=2**50)

    def log(self, events: list[dict]) -> list[dict]:
        rows = []
        for event in (
            self.choices(events, k=120) + [self.pair() | {"offer_hash": "gone"}] * 3
        ):
            entry = {
                "candidate_id": event["candidate_id"],
                "job_id": self.mostly(event["job_id"], ["JOB-9"], 0.05),
                "expected_hash": self.mostly(event["offer_hash"], [None, "old"]),
                "actual_hash": self.maybe("seen", 0.3),
                "result": self.mostly(
                    "PASS", ["FAIL", "FAIL", "FAIL", None, "pass"], 0.4
                ),
                "notes": self.maybe(self.choice(EDGE_CASE_TEXTS)),
            }
            start = self.choice(START_TIMES)
            for _ in range(self.randint(1, 3)):
                delay = self.choice([0, 20, 30, 60, 95]) * timedelta(minutes=1)
                rows.append(
                    entry
                    | {"verified_at": self.maybe(start + self.mostly(delay, DELAYS))}
                )
        return self.numbered("log_id", rows)

    def snapshots(self) -> list[dict]:
        averages = [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            168.0,
            96.0,
            0.0,
            250.5,
            90.0,
        ]
        timestamps = [None, *START_TIMES[3:-2]]
        rows = [
            {
                "snapshot_time": self.choice(timestamps),
                "avg_tth_hours": self.choice(averages),
            }
            for _ in range(30)
        ]
        return self.numbered("snapshot_id", rows)

    def dictionary(self) -> list[dict]:
        text_columns = SCHEMAS["metric_dictionary"].names[1:]
        metrics = [
            "avg_tth_hours",
            "signed_pct",
            "tampered_count",
            "Signed_Pct",
            "signed_count",
        ]
        return [
            {"metric_name": name}
            | {
                column: self.maybe(self.choice(EDGE_CASE_TEXTS))
                for column in text_columns
            }
            for name in metrics
        ]

    def candidate_intake(self) -> list[dict]:
        candidate_ids = [
            "hot",
            "c-3",
            "C-3",
            *[f"new-{i}" for i in range(12)],
            *["new-0"] * 7,
        ]
        rows = [self.registration(self.choice(candidate_ids)) for _ in range(70)]
        return self.numbered(
            "row_no",
            [
                {name: self.maybe(value, 0.04) for name, value in r.items()}
                for r in rows
            ],
        )

    def with_time_texts(self, row: dict) -> dict:
        iso_times = {name: row[name] and row[name].isoformat() for name in MILESTONES}
        return row | {
            name: self.mostly(text, TIMESTAMP_STRINGS, 0.5)
            for name, text in iso_times.items()
        }

    def event_intake(self) -> list[dict]:
        rows = []
        for index in range(150):
            row = self.with_time_texts(self.application())
            if index % 3 == 0:
                row |= {
                    "batch_id": 0,
                    "candidate_id": "new-0",
                    "verification_status": None,
                }
            else:
                candidate_id = self.mostly(
                    f"new-{self.randrange(13)}", [row["candidate_id"], None], 0.1
                )
                job_id = self.maybe(row["job_id"], 0.03)
                row |= {
                    "batch_id": self.randint(1, 40),
                    "candidate_id": candidate_id,
                    "job_id": job_id,
                }
            rows.append(row)
        return self.numbered("row_no", rows + rows[:5])

    def drafts(self) -> list[dict]:
        rows = [
            self.pair()
            | {"salary_inr": self.choice(SALARIES)}
            | {name: self.moment() for name in MILESTONES[3:]}
            for _ in range(160)
        ]
        return self.numbered(
            "draft_id",
            [
                {name: self.maybe(value, 0.06) for name, value in r.items()}
                for r in rows
            ],
        )

    def feed(self) -> list[dict]:
        rows = []
        for _ in range(110):
            application_key = self.pair()
            event_time = self.choice(START_TIMES)
            for name in MILESTONE_NAMES[: self.mostly(5, [1, 2, 3, 4, 4], 0.4)]:
                milestone = self.mostly(
                    name, [*MILESTONE_NAMES, "withdrawn", name.upper()], 0.15
                )
                message = application_key | {
                    "milestone": milestone,
                    "event_time": event_time,
                }
                message = {
                    column: self.maybe(value, 0.02) for column, value in message.items()
                }
                rows.append(message | {"received_at": event_time + self.choice(DELAYS)})
                event_time += self.choice(DELAYS)
        messages = self.numbered("message_id", rows + self.sample(rows, 15))
        deliveries = messages + self.sample(messages, 40) + [messages[0]] * 150
        self.shuffle(deliveries)
        return deliveries

    def csv_lines(self) -> list[dict]:
        lines = [
            ",".join(OFFER_EXPORT_SCHEMA.names),
            "",
            " ",
            "," * 14,
            '"",' * 14 + '""',
            "candidate_id",
        ]
        for _ in range(120):
            row = self.registration("") | self.with_time_texts(self.application())
            row["tamper_detected"] = self.mostly(
                row["tamper_detected"], ["yes", " 1", "01"], 0.1
            )
            buffer = io.StringIO()
            quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
            writer = csv.writer(buffer, quoting=quoting, lineterminator="")
            writer.writerow(row[name] for name in OFFER_EXPORT_SCHEMA.names)
            text = buffer.getvalue()
            truncated = text[: self.randrange(len(text))]
            malformed_lines = [
                truncated,
                *(text + suffix for suffix in (",", '"', ',"x')),
            ]
            malformed_lines += [f'"{text}', f'a"b{text}', f"{text}\n"]
            lines.append(self.mostly(text, malformed_lines))
        return self.numbered(
            "line_no",
            [
                {"file_name": self.choice("ab") + ".csv", "line_text": line}
                for line in lines
            ],
        )
