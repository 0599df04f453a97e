"""Generate small random tables dominated by edge cases. All names, numbers and corrupt values are synthetic.

Values are sampled from short lists to force key collisions and timestamp ties and to cover each rule's edge cases.
"""

import json
import random
from datetime import timedelta

from tests.support import ROOT, at

MISSING = object()
MALFORMED_VALUES = [
    MISSING,
    None,
    "",
    " ",
    "x",
    0,
    1,
    2.5,
    True,
    [],
    ["a"],
    {},
    {"a": 1},
    "{braces}",
    '{"a": 1}',
    "[1]",
]
BOOLEAN_VALUES = [
    True,
    True,
    "true",
    "true",
    False,
    "false",
    "TRUE",
    " true",
    "False\t",
    1,
    "yes",
]
SCORES = [
    *range(0, 28, 2),
    4.5,
    9,
    9.5,
    19,
    -1,
    99,
    "7",
    " 12\xa0",
    "1e1",
    ".5",
    "NaN",
    "7d",
    "12,5",
    "1e999",
]
NUMBERS = [
    0,
    1,
    1,
    1,
    2,
    2,
    3,
    "1",
    "2",
    "02",
    " 3 ",
    "+4",
    "-1",
    2.0,
    "2.0",
    "99999999999999999999",
]
UNIT_IDS = [
    "u1",
    "u1",
    "u1",
    "u2",
    "u2",
    " u2\n",
    "U2",
    "u3",
    "u4",
    "u5",
    6,
    "None",
    "null",
    "nan",
    "NO_MATCH",
    "unk_uhs",
    "UNK_UHS",
]
UNIT_NAMES = [
    "UBS Central",
    "ubs central ",
    "UBS Água",
    'UBS "Sul", anexo',
    "não respondeu",
]
CITIES = [
    *(
        "São Belquirão",
        "SÃO BELQUIRÃO",
        "Sao Belquirao",
        "Sao Belquirap",
        "Sao Belqirap",
        "valdorim-açu",
        " Valdorim-Açu",
    ),
    *(
        "d'água",
        "Lagoa",
        "Lagoas",
        "Lagoaz",
        "Lagos",
        "n/a",
        "Não respondeu",
        "fake city",
        " Teste",
        "Quebrada",
    ),
]
DAYS = [
    "2025-12-31",
    "2026-01-01",
    "2026-01-04",
    "2026-01-25",
    "2026-01-27T23:59:59",
    "2026-01-28",
    "2026-02-16",
    "2026-03-01T12:00",
]
DAYS += ["2026-04-18T23:59:59", "2026-04-19", "2026-04-25", "2026-05-10", "2026-05-12"]
DATE_TEXTS = [
    "2026-03-01T10:00:00.000Z",
    " 2026-03-01T10:00:00.250Z ",
    "2026-04-20T00:00:00.000Z",
    "01/03/2026",
    "20/04/2026",
]
DATE_TEXTS += [
    "31/02/2026",
    "1/3/2026",
    "2026-03-01",
    "2026-03-01T24:00:00.000Z",
    "2026-03-01T10:00:00Z",
    "01/01/0000",
]
CHANGE_TIMES = [at("2026-04-20") + timedelta(days=2 * step) for step in range(14)]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = [f"{letter}{index}" for letter in "aBçé" for index in range(45)] + [
            " ",
            "",
            " a1",
            "long-identifier",
        ]

    def pick(self, values, junk: float = 0.12):
        return self.random.choice(
            MALFORMED_VALUES if self.random.random() < junk else values
        )

    def record(self, junk: float = 0.06, **fields):
        return self.pick(
            [{name: value for name, value in fields.items() if value is not MISSING}],
            junk,
        )

    def several(self, item_factory, max_items: int):
        items = [item_factory() for _ in range(self.random.randint(0, max_items))]
        return self.pick([[item for item in items if item is not MISSING]], 0.06)

    def time(self, days=DAYS):
        seconds = int(at(self.random.choice(days)).timestamp())
        raw_seconds = self.pick(
            [seconds] * 8 + [f" {seconds}", seconds * 1000, float(seconds)], 0.03
        )
        seconds_key, nanos_key = self.random.choice(
            [("_seconds", "_nanoseconds")] * 6 + [("seconds", "nanos")]
        )
        return self.record(
            **{seconds_key: raw_seconds, nanos_key: self.pick([0, 999_999_999, "1500"])}
        )

    def owner(self) -> str:
        return self.random.choice(["a0"] * 30 + self.ids + ["stranger"] * 5)

    def form(self):
        def generate_score():
            return self.record(
                type=self.pick(["PHQ", "PHQ", "GAD", "GAD", "phq"], 0.03),
                score=self.pick(SCORES, 0.05),
            )

        answers = {
            item: self.pick([False] * 20 + BOOLEAN_VALUES)
            for item in ("ideation", "method", "plan", "means", "recentAttempt")
        }
        return self.record(
            type=self.pick(["screening", "Follow_Up "]),
            status=self.pick(["completed", "partial"]),
            date=self.time(),
            scores=self.several(generate_score, 5),
            srap=self.record(0.6, **answers),
        )

    def user(self):
        def generate_answer():
            return self.record(
                variable=self.pick(["ms4", "psychtr", "psychhosp", "MS4"]),
                value=self.pick([" 1", 2], 0.4),
            )

        def generate_flag():
            return self.pick([MISSING] * 60 + BOOLEAN_VALUES, 0.04)

        def generate_contact(*templates: str):
            return self.pick(
                [self.random.choice(templates).format(self.random.randrange(400))] * 9
                + ["000.000-00", "7"],
                0.2,
            )

        return self.record(
            0.02,
            id=self.pick(self.ids),
            gender=self.pick(
                [
                    "F",
                    "f ",
                    "Male",
                    "homem",
                    "woman",
                    2,
                    "N/A",
                    "não informado",
                    "outro",
                ]
            ),
            risk=self.pick(["low", "M", " alto", "?"]),
            group=self.pick(["pilot", 2]),
            source=self.pick(
                ["web", {"name": "app"}, {"name": {}}, '{"name": "quoted"}']
            ),
            createdAt=self.time(),
            organization=self.record(
                id=self.pick(UNIT_IDS + [f"r{self.random.randrange(60)}"] * 12),
                name=self.pick(UNIT_NAMES),
                city=self.pick(CITIES),
                validate=self.pick(BOOLEAN_VALUES),
                testEnvironment=generate_flag(),
            ),
            isTestUser=generate_flag(),
            isTest=generate_flag(),
            invalid=generate_flag(),
            forms=self.several(self.form, 5),
            baseline=self.several(
                lambda: self.record(answers=self.several(generate_answer, 5)), 2
            ),
            whatsapp=self.record(
                authorizedNotifications=self.pick(BOOLEAN_VALUES),
                whatsappId=self.pick(["w1"]),
                lastConfirmationResponseAt=self.pick([self.time(), DATE_TEXTS[0]]),
            ),
            name=self.pick(["Made Up"]),
            email=generate_contact("p{}@example.org", " P{}@Example.org"),
            cpf=generate_contact("000.111.{}", "000111{}"),
            phone=generate_contact("(00) 0111-{}", "000111{}"),
            birthDate=self.time(
                [
                    "1946-04-26",
                    "1946-04-27",
                    "1969-12-31T23:00",
                    "2008-04-26",
                    "2008-04-27",
                    "1996-02-29",
                    "2030-01-01",
                ]
            ),
            termsOfConsent=self.pick(BOOLEAN_VALUES),
        )

    def journey(self):
        return self.record(
            0.02,
            type=self.pick(
                [
                    "GAD",
                    "gad",
                    " GAD",
                    "ansiedade",
                    "Depressão",
                    "PHQ",
                    "DEPRESSION",
                    "insônia",
                ]
            ),
            enabled=self.pick(BOOLEAN_VALUES),
            isCompleted=self.pick([False] * 20 + BOOLEAN_VALUES),
            lastSession=self.pick(NUMBERS),
            lastAccess=self.time(),
            score=self.pick(SCORES),
        )

    def session(self):
        return self.record(
            0.02,
            sessionNumber=self.pick(NUMBERS),
            isCompleted=self.pick(BOOLEAN_VALUES),
            name=self.pick(["Sessão"]),
            completedDate=self.pick(DATE_TEXTS),
            steps=self.several(lambda: self.record(done=self.pick(BOOLEAN_VALUES)), 4),
            daily=self.record(
                0.3,
                shift=self.pick(["morning", "Night"]),
                dayStart=self.pick([0, 0, "1", 2, -1]),
                dayEnd=self.pick([1, " 3", 60, 367]),
            ),
        )

    def message(self):
        return self.record(
            0.02,
            userId=self.pick([self.owner()]),
            patientId=self.pick([self.owner()]),
            createdAt=self.time(),
            type=self.pick(["reminder", " Reminder", "help_request"]),
            channel=self.pick(["push", "PUSH "]),
            source=self.pick(["app", "Chatbot"]),
            status=self.pick(["sent", "delivered", " READ", "failed"]),
            rating=self.pick([1, 5, "4", 4.5, 0, 6]),
        )

    def text(self, payload) -> str | None:
        if payload is MISSING:
            return None
        serialized = json.dumps(
            payload,
            ensure_ascii=self.random.random() < 0.2,
            indent=self.random.choice([None] * 5 + [1]),
        )
        return self.random.choice(
            [serialized] * 60
            + [
                serialized[:-1],
                serialized[: len(serialized) // 2],
                serialized + " x",
                None,
            ]
        )

    def places(self) -> dict[str, list[tuple[str, str | None, str | None]]]:
        """Return each collection's document references as (name, ID, path parameters) tuples."""

        def generate_journey_ref(index: int):
            user_id = self.owner()
            journey_id = self.random.choice(["GAD", "DEPRESSION", "PHQ"])
            parent = self.random.choice(
                [f"users/{user_id}"] * 20
                + ["drafts/1", "users/", f"archive/users/{user_id}"]
            )
            suffix = self.random.choice(
                [""] * 6 + [f"/copy{index}", f"/sessions/s{index}"]
            )
            path_params = self.random.choice(
                [
                    None,
                    None,
                    {"userId": user_id},
                    {"userId": user_id},
                    {"userId": "a1"},
                    {},
                ]
            )
            return (
                f"{parent}/journeys/{journey_id}{suffix}",
                self.random.choice([journey_id] * 15 + [None]),
                path_params and json.dumps(path_params),
            )

        def generate_session_ref(index: int):
            journey_id = self.pick(["GAD", "DEPRESSION", " GAD "], 0.05)
            path_params = self.text(
                self.record(
                    0.02, userId=self.pick([self.owner()], 0.03), journeyId=journey_id
                )
            )
            return (
                f"users/x/journeys/y/sessions/{index}",
                self.random.choice(["s1", "s2", ""] * 5 + [None]),
                path_params,
            )

        users = [(f"users/{user_id}", user_id, "{}") for user_id in self.ids]
        return {
            "users": users,
            "journeys": list(
                {
                    doc_ref[0]: (*doc_ref[:2], doc_ref[2] or None)
                    for doc_ref in map(generate_journey_ref, range(420))
                }.values()
            ),
            "sessions": [generate_session_ref(index) for index in range(1200)],
            "notifications": [
                (f"notifications/{index}", str(index), "{}") for index in range(150)
            ],
            "patient_feedback": [
                (f"patient_feedback/{index}", str(index), "{}") for index in range(60)
            ],
        }

    def change(self, doc_ref, payload_factory, **overrides) -> dict:
        return {
            "document_name": f"{ROOT}/{doc_ref[0]}",
            "document_id": doc_ref[1],
            "changed_at": self.random.choice(CHANGE_TIMES),
            "event_id": f"{self.random.getrandbits(60):x}",
            "operation": self.random.choice(
                ["CREATE", "CREATE", "UPDATE", "UPDATE", "UPDATE", "DELETE", "delete"]
            ),
            "json_data": self.text(payload_factory()),
            "old_data": self.text(self.random.choice([payload_factory(), MISSING])),
            "path_params": doc_ref[2],
        } | overrides

    def snapshot_row(self) -> dict:
        def generate_cell(values):
            return self.random.choice([*map(str, values), "", None])

        return {
            "user_id": generate_cell(self.ids[:60] + ["gone"]),
            "email": generate_cell(
                [
                    "made.up@example.org",
                    " Ab@Example.org\t",
                    "@x",
                    "a@b@c",
                    "no-at-sign",
                    "line\r\nend@x",
                ]
            ),
            "json_data_user": self.text(self.user()),
            "first_form_ts": generate_cell([1_770_000_000, "1.5"]),
            "journey_id": generate_cell(["GAD", '#quoted "text", with\\ marks']),
            "enabled": generate_cell(BOOLEAN_VALUES),
            "last_access_seconds": generate_cell([" 17"]),
            "session_number": generate_cell([*NUMBERS, "2.5", "1e1"]),
            "is_completed": generate_cell(BOOLEAN_VALUES),
            "completed_date": generate_cell(DATE_TEXTS),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every source table."""
    generator = _EdgeCaseGenerator(seed)
    rng = generator.random
    payload_factories = {
        "users": generator.user,
        "journeys": generator.journey,
        "sessions": generator.session,
    }
    tables = {}
    for collection, doc_refs in generator.places().items():
        payload_factory = payload_factories.get(collection, generator.message)
        latest_rows = [
            generator.change(
                doc_ref,
                payload_factory,
                operation="UPDATE",
                changed_at=rng.choice(CHANGE_TIMES[:3]),
            )
            for doc_ref in doc_refs
        ]
        latest_rows = [
            row
            for row in latest_rows
            if collection in payload_factories and rng.random() < 0.9
        ]
        if collection == "users":
            doc_refs = doc_refs + [
                (f"{prefix}/{user_id}", user_id, "{}")
                for prefix in ("old", "zone")
                for user_id in generator.ids[:12]
            ]
        changelog = [
            generator.change(
                rng.choice(doc_refs[:1] * (len(doc_refs) // 6) + doc_refs),
                payload_factory,
            )
            for _ in range(2 * len(doc_refs))
        ]
        # Add changes that tie with a stored row on timestamp and event ID but differ in payload, then exact duplicates.
        changelog += [
            row | {"json_data": generator.text(payload_factory())}
            for row in latest_rows[::9]
        ]
        changelog += rng.sample(changelog, len(changelog) // 10)
        rng.shuffle(changelog)
        tables |= {
            f"{collection}_raw_latest": latest_rows,
            f"{collection}_raw_changelog": changelog,
        }

    snapshot = [generator.snapshot_row() for _ in range(200)]
    cutoffs = [None, 0.0, 9.0, 10.0, 15.0]
    return (
        tables
        | _generate_flow_tables(generator)
        | {
            "flat_snapshot": snapshot + snapshot[::7],
            "unit_population": [
                {
                    "health_unit_key": key,
                    "target_population": rng.choice([None, 0, -5, 10, 1000]),
                }
                for key in [
                    "u1",
                    "u2",
                    " u3",
                    "UNK_UHS",
                    "nobody",
                    *(f"r{index}" for index in range(40)),
                ]
            ],
            "cfg_eligibility_rules": [
                {
                    "rule_version": version,
                    "valid_from": at(day),
                    "phq_cutoff": rng.choice(cutoffs),
                    "gad_cutoff": rng.choice(cutoffs),
                }
                for version, day in (
                    ("a", "2026-01-01"),
                    ("B", "2026-02-16"),
                    ("b", "2026-02-16"),
                    ("c", "2026-04-19"),
                    ("d", "2027-01-01"),
                )
            ],
            "cfg_worsening_rules": [
                {
                    "rule_id": rule_id,
                    "instrument": rng.choice(["PHQ", "PHQ", "GAD", "GAD", "phq", None]),
                    "compared_with": rng.choice(
                        [
                            "BASELINE",
                            "BASELINE",
                            "PREVIOUS",
                            "PREVIOUS",
                            "previous",
                            None,
                        ]
                    ),
                    "min_increase": rng.choice([None, -1.0, 0.0, 4.0, 4.5]),
                    "alert_priority": rng.choice(["HIGH", None]),
                    "is_active": rng.choice([True, True, True, False, None]),
                }
                for rule_id in range(25)
            ],
        }
    )


def _generate_flow_tables(generator: _EdgeCaseGenerator) -> dict[str, list[dict]]:
    """Generate five four-item templates, plus attempts and responses often inconsistent with them and each other."""
    choose = generator.random.choice
    timestamps = [None, *(at(f"2026-03-0{day}T23:59") for day in range(1, 5))]
    templates = [("FORM", None, None), ("SESSION", "GAD", 1)]
    templates += [
        ("DAILY_TASK", "GAD", session_number) for session_number in (1, 2, None)
    ]
    items = [
        {
            "item_id": 4 * template_id + position,
            "template_id": template_id,
            "item_order": choose(range(9)),
            "item_code": f"q{position}",
            "instrument": choose(["PHQ", "GAD", "IGI", "IGI", "igi", None]),
            "allowed_values": choose([None, [], ["0", "1", "4", None]]),
            "is_required": choose([True, False, None]),
            **dict(
                zip(
                    ("template_kind", "journey_id", "session_number"),
                    templates[template_id],
                    strict=True,
                )
            ),
        }
        for template_id in range(5)
        for position in range(4)
    ]
    attempts = [
        {
            "attempt_id": attempt_id,
            "user_id": generator.owner(),
            "template_id": choose(range(6)),
            "opened_at": choose(timestamps),
        }
        for attempt_id in range(400)
    ]
    responses = [
        {
            "response_id": response_id,
            "attempt_id": choose([attempt["attempt_id"]] * 18 + [None, -1]),
            "item_id": choose(
                [4 * attempt["template_id"] + position for position in range(4)] * 5
                + [None, 0, 99]
            ),
            "responded_at": choose(timestamps),
            "response_value": choose(
                ["0", "1", "1", "\u00a01 ", "3", "4", "+2", "2.0", "-1", "b", " ", None]
            ),
        }
        for response_id, attempt in enumerate(
            generator.random.choices(attempts, k=3000)
        )
    ]
    rules = [
        {
            "rule_id": rule_id,
            **{
                name: choose([*range(21), None])
                for name in ("item_id", "based_item_id", "go_to_item_id")
            },
            "match_values": choose([["0", "1"], ["1", None], [], None]),
        }
        for rule_id in range(80)
    ]
    attempts.append({"attempt_id": -1})
    for item, code in zip(
        items[-4:], ("phq9", "ideation", "timing", "timing"), strict=True
    ):
        item.update(item_code=code, instrument="SRAP", allowed_values=None)
    return {
        "meta_item": items,
        "flow_attempts": attempts,
        "flow_responses": responses,
        "meta_branch_rule": rules,
    }
