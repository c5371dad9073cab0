"""Generate source tables in which nearly every row is an edge case.

All data is synthetic, and the malformed JSON is intentional. Values are sampled from short lists
to produce key collisions, timestamp ties and duplicate rows.
"""

import json
import random
from datetime import datetime, timedelta

from tallysheet import schema

BATCHES = [
    "B1",
    "B1",
    "B1",
    "b1",
    "B1 ",
    "B2",
    "B3",
    "B4",
    "007",
    "7",
    "",
    None,
    "Zé😀",
    "Zé😀",
    "Zｚ",
    'say "hi",\r\nthen\\',
    "\\",
    '"',
    '""',
    "#5",
    " ",
    "L" * 300,
]
WORKER_IDS = [
    "W01",
    "W01",
    "W01",
    "W02",
    "W03",
    "W04",
    "w01",
    "W-01",
    "01",
    "W01 ",
    "",
    None,
    " ",
]
WORKER_NAMES = [
    "Ada Lund",
    " Ada Lund",
    "Lund, Ada",
    "ADA LUND",
    "Bo Ek",
    "Bo",
    " ",
    "",
    None,
]
LABELS = ["A", "A", "A", "a", "A\t", "x\ry", "", None]
MONTH_LABELS = [
    "January",
    "January",
    "feb 2024",
    "Sep-24",
    " Sep-25\t",
    "Q3",
    "Later",
    "",
    None,
]
RESOURCE_TYPES = [
    "Remote",
    "remote",
    " Remote\n",
    "REMOTE ",
    " remote",
    "Remot",
    "Inhouse",
    "",
    None,
]
WORK_TYPES = [
    "Annotation",
    "qc",
    "QC ",
    "Q.C.",
    "tracking",
    "Project",
    "DL",
    "a`b",
    "é",
    "50%",
    "",
    None,
]
NUMBERS = [
    "8",
    "8",
    "2.5",
    "0",
    "40",
    "007",
    ".5",
    "6.",
    "+4",
    "-3",
    "1e1",
    "1,200",
    " 2\t",
    "3 ",
    "",
    None,
    " ",
    "nan",
    "5d",
    "1_0",
    "0x10",
    "95%",
    "٣",
    "\x015",
    ", 5",
    "1 0",
    ".",
]
ACCURACIES = [
    "95%",
    "95",
    "0.95",
    "85",
    "88.5 %",
    "1",
    "1%",
    "0.5%",
    "1.5",
    "150",
    "-5",
    "0.12345",
    "0.03125",
    "0.00005",
    "inf",
    "9,5",
    "9,5%",
    "nan%",
    "%",
    "N/A",
    "",
    None,
]
DATES = [
    "2024-01-31",
    "2024-1-31 18:00:00",
    "2/1/2024 6:00:00",
    "2/29/2024",
    "2024-03-10",
    " 2024-03-20\n",
    "2024-09-07 0:30:00",
    "09/08/2024 0:30:00",
    "2024-09-08",
    "2024-12-31",
    "1/1/2025",
    "2025-06-30 23:59:59",
    "7/1/2025",
    "2025-11-28",
    "2025-12-05",
    "2026-01-02",
]
INVALID_DATES = [
    "2025-02-29",
    "13/1/2024",
    "1/2/24",
    "2024-01-05 24:00:00",
    "2024-01-05T10:00:00",
    "45321",
    " ",
    "",
    None,
]
DROPDOWN_VALUES = [
    '{"name":"Media","id":"a"}',
    '{"name":"","id":"c"}',
    '{"name":5,"id":"b"}',
    '{"id":"z"}',
    "{}",
    '{"name":"ALL"}',
    '"a"',
    '"b"',
    '"1"',
    '"n"',
    '"Health"',
    '""',
    "0",
    "1",
    "3",
    "4",
    "5",
    "9",
    "-1",
    "1.0",
    "1e0",
    "4294967296",
    "123456789012345678901",
    "true",
    "false",
    '["a"]',
    "null",
]
DROPDOWN_OPTIONS = [
    ("a", "Retail"),
    ("b", "Old"),
    ("c", "Energy"),
    ("b", "Health"),
    ("n", None),
    (None, "Nameless id"),
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    assignments = [_random_assignment(rng) for _ in range(150)]
    time_logs = [_random_entry(rng) for _ in range(400)]
    return {
        "assignments": assignments + rng.choices(assignments[:10], k=15),
        "time_logs": time_logs + rng.choices(time_logs, k=60),
        "sheet_rows": [
            line for tab_id in range(14) for line in _random_tab(rng, tab_id)
        ],
        "field_defs": _make_field_defs(),
        "task_pages": _random_task_pages(rng),
        "assignment_edits": _shuffle_with_duplicates(
            rng, [_random_edit(rng, edit_id) for edit_id in range(90)]
        ),
        "task_updates": _shuffle_with_duplicates(
            rng, [_random_update(rng, update_id) for update_id in range(250)]
        ),
    }


def _random_number(rng: random.Random, infinite: float) -> str | None:
    return rng.choice(
        ["inf", "-Infinity", "+INF"] if rng.random() < infinite else NUMBERS
    )


def _random_timestamp(rng: random.Random) -> datetime:
    base_time = rng.choice(
        [
            datetime(2024, 1, 31, 22),
            datetime(2024, 9, 7, 22),
            datetime(2025, 12, 31, 22),
        ]
    )
    return base_time + timedelta(
        minutes=30 * rng.randrange(9), seconds=rng.choice([0, 0, 1])
    )


def _random_assignment(rng: random.Random) -> dict:
    start_index = rng.randrange(len(DATES))
    end_index = min(max(start_index + rng.choice([-1, 0, 1, 1, 2]), 0), len(DATES) - 1)
    return {
        **{name: rng.choice(LABELS) for name in schema.ASSIGNMENT_COLUMNS},
        **{name: _random_number(rng, infinite=0.02) for name in schema.MEASURES},
        "batch": rng.choice(BATCHES),
        "month_label": rng.choice(MONTH_LABELS),
        "industry": rng.choice(["Retail", " health", "Other", "", None]),
        "worker_id": rng.choice(WORKER_IDS),
        "worker_name": rng.choice(WORKER_NAMES),
        "resource_type": rng.choice(RESOURCE_TYPES),
        "work_type": rng.choice(WORK_TYPES),
        "accuracy": rng.choice(ACCURACIES),
        "start_date": (
            DATES[start_index] if rng.random() < 0.85 else rng.choice(INVALID_DATES)
        ),
        "end_date": (
            DATES[end_index] if rng.random() < 0.8 else rng.choice(INVALID_DATES)
        ),
    }


def _random_entry(rng: random.Random) -> dict:
    return {
        **{name: _random_number(rng, infinite=0.002) for name in schema.MINUTE_COLUMNS},
        "submitted_at": _random_timestamp(rng) if rng.random() < 0.85 else None,
        "work_date": rng.choice(DATES + INVALID_DATES),
        "batch": rng.choice([*BATCHES, "only logged"]),
        "worker_id": rng.choice([*WORKER_IDS, "W99"]),
    }


def _random_tab(rng: random.Random, tab_id: int) -> list[dict]:
    kind = ["assignments", "time_logs", "assignments", "time_logs", "other"][tab_id % 5]
    expected_headers = list(
        (
            schema.LOG_HEADERS if kind == "time_logs" else schema.ASSIGNMENT_HEADERS
        ).values()
    )
    header = rng.choices(
        [
            *expected_headers,
            None,
            "",
            "Notes",
            expected_headers[0].lower(),
            expected_headers[1] + " ",
        ],
        k=len(expected_headers),
    )
    lines = [header if tab_id != 2 else None, None, []]
    lines += [rng.choices(NUMBERS + BATCHES, k=rng.randrange(30)) for _ in range(4)]
    rows = [
        {"tab_id": tab_id, "tab_kind": kind, "line_no": n, "cells": c}
        for n, c in enumerate(lines, start=1)
    ]
    return {0: rows[1:], 1: rows[1:], 3: rows[:1]}.get(tab_id, rows)


def _make_field_defs() -> list[dict]:
    def make_config(options: list[tuple]) -> dict:
        return {
            "options": [{"id": option_id, "name": name} for option_id, name in options]
        }

    return [
        {
            "def_id": 9,
            "field_id": "cf_industry",
            "field_type": "text",
            "type_config": make_config([("a", "Stale")]),
        },
        {
            "def_id": 2,
            "field_id": "cf_industry",
            "field_type": "drop_down",
            "type_config": make_config(DROPDOWN_OPTIONS),
        },
        {
            "def_id": 3,
            "field_id": "cf_size",
            "field_type": "drop_down",
            "type_config": make_config([("1", ""), ("", "M")]),
        },
        {"def_id": 4, "field_id": "cf_bare", "field_type": "drop_down"},
        {
            "def_id": 5,
            "field_id": "cf_bare",
            "field_type": "drop_down",
            "type_config": make_config(DROPDOWN_OPTIONS),
        },
        {
            "def_id": 6,
            "field_id": "cf_count",
            "field_type": "number",
            "type_config": make_config([]),
        },
    ]


def _random_custom_fields(rng: random.Random, values: list) -> list[dict]:
    field_ids = rng.choices(
        ["cf_industry", "cf_industry", "cf_industry", "cf_size", "cf_bare", None],
        k=rng.randrange(4),
    )
    return [{"id": field_id, "value": rng.choice(values)} for field_id in field_ids]


def _random_task_json(rng: random.Random, names: list) -> str:
    task = {
        "id": rng.choice([None, *[f"t{n}" for n in range(40)]]),
        "name": rng.choice(names),
        "parent": rng.choice([None] * 4 + [f"t{n}" for n in range(44)]),
        "status": rng.choice(["open", "closed", None]),
        "archived": rng.choice([True, False, None]),
        "date_created": rng.choice(
            [
                "1704067200123",
                "9999999999999",
                "0",
                "-1",
                "17040672001234",
                "1\n",
                "",
                None,
            ]
        ),
        "extra": {"tasks": 1},
    }
    members = [
        f"{json.dumps(key)}:{json.dumps(value)}"
        for key, value in task.items()
        if rng.random() < 0.95
    ]
    fields = [
        f'{{"id":{json.dumps(f["id"])},"value":{f["value"]}}}'
        for f in _random_custom_fields(rng, DROPDOWN_VALUES)
    ]
    fields += rng.choices(["null", '{"id":"cf_industry"}'], k=rng.randrange(2))
    return (
        "{"
        + ",\n".join(
            [*members, f'"custom_fields":[{",".join(fields)}]'] if fields else members
        )
        + "}"
    )


def _random_task_pages(rng: random.Random) -> list[dict]:
    def make_page(size: int, names: list) -> str:
        return (
            '{"tasks":['
            + ",".join(_random_task_json(rng, names) for _ in range(size))
            + '],"last_page":false}'
        )

    other_names = [f"other {n}" for n in range(150)]
    responses = [
        (1, 0, 200, make_page(100, other_names)),
        (1, 1, 429, make_page(3, BATCHES)),
        (1, 1, 200, make_page(20, BATCHES)),
        (2, 0, 200, make_page(100, other_names)),
        (2, 1, 200, make_page(5, BATCHES)[:-30]),
        (2, 2, 200, make_page(6, BATCHES)),
        (3, 1, 200, ' {"tasks":[null,{}]}\n'),
        (4, 0, 200, "{}"),
        (4, 0, 200, '{"tasks":null}'),
        *[
            (5, 0, 200, body)
            for body in (
                None,
                "",
                "null",
                "[]",
                '{"tasks":{}}',
                "{'tasks':[]}",
                "{} {}",
                "{},{}",
            )
        ],
    ]
    return [
        {
            "list_id": list_id,
            "page_no": n,
            "http_status": status,
            "body": body,
            "fetched_at": datetime(2026, 1, 1),
        }
        for list_id, n, status, body in responses
    ]


def _random_edit(rng: random.Random, edit_id: int) -> dict:
    is_deleted = rng.random() < 0.3
    edit = {
        "edit_id": edit_id,
        "row_id": rng.randrange(140, 180),
        "edited_at": _random_timestamp(rng),
        "is_deleted": is_deleted,
    }
    return edit if is_deleted else edit | _random_assignment(rng)


def _random_update(rng: random.Random, update_id: int) -> dict:
    is_hot_key = rng.random() < 0.4
    return {
        "update_id": update_id,
        "task_id": "t1" if is_hot_key else f"t{rng.randrange(50)}",
        "updated_at": _random_timestamp(rng),
        "is_deleted": rng.random() < 0.2,
        "task_name": "B1" if is_hot_key else rng.choice(BATCHES),
        "custom_fields": _random_custom_fields(
            rng, ["0", '"a"'] if is_hot_key else [*DROPDOWN_VALUES, None, "", "a", "{"]
        )
        or None,
    }


def _shuffle_with_duplicates(rng: random.Random, changes: list[dict]) -> list[dict]:
    """Return the change feed in random order, with some changes duplicated."""
    feed = changes + rng.choices(changes, k=len(changes) // 10)
    return rng.sample(feed, len(feed))
