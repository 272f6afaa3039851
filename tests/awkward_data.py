"""Small input tables covering edge cases. All IDs, names and malformed text are synthetic."""

import json
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playshelf.defaults import RANK, USER_ID_OFFSET
from playshelf.sources.tables import SCHEMAS

USERS = [USER_ID_OFFSET + idx for idx in (*range(-3, 57), 2**31 - 1, -(2**31))]
OUT_OF_RANGE_USERS = [
    USER_ID_OFFSET + 2**31,
    USER_ID_OFFSET - 2**31 - 1,
    7,
    -(2**63),
    2**63 - 1,
]
GAMES = [10 * i for i in range(1, 141)]
BOUNDARY_GAMES = [2**31 - 1, 2**31, -5]
BUSY_USER, COLLECTOR = USERS[4], USERS[5]

INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "<html>",
    "{",
    '{"a":1} x',
    '{"a":1}]',
    "1,2",
    "[]",
    "{}",
    '"text"',
    "7",
]

RAW_USER_IDS = [
    *(None, "", " \t\r\n", "abc", "1.5", "7e16", "+", "--1", "1 2", "٣", "9" * 400),
    *(f"{USERS[6]}\x0b", f"\xa0{USERS[6]}"),
    *(
        f" {USERS[6]}\r\n",
        f"+{USERS[7]}",
        "0" * 300 + str(USERS[8]),
        f"-{USERS[9]}",
        f"{USERS[9]}.0",
    ),
    *map(str, OUT_OF_RANGE_USERS),
]

_USER = USERS[3]
EXPORT_LINES = [
    *(
        "",
        "\r",
        "\r\r",
        " ",
        "user_id\tapp_id\tplaytime_forever",
        "user_id\tapp_id\tplaytime_forever\r",
        "\t\t",
    ),
    *(
        f"{_USER}\t10\t5",
        f"{_USER}\t10\t5\r",
        f" {_USER} \t 0010\t-0 ",
        f"{_USER}\t-2147483648\t2147483647",
    ),
    *(
        f"{_USER}\t10",
        f"{_USER}\t10\t5\t",
        f"{_USER},10,5",
        f"{_USER}\t10\t5\r\r",
        f"{_USER}\t1\r0\t5",
        "x" * 9000,
    ),
    *(f"{_USER}\tNULL\t5", f"{_USER}\tnull\t5", "\\N\tx\t5"),
    *(f'"{_USER}"\t10\t5', f"{_USER}\t+10\t5", f"{_USER}\t10\t5.0"),
    *(
        f"{_USER}\t2147483648\t5",
        f"{_USER}\t10\t{'9' * 50}",
        f"{'0' * 50}{_USER}\t10\t5",
        f"{_USER}\t10\t5\u2028",
    ),
    *(f"{user}\t10\t5" for user in (*OUT_OF_RANGE_USERS, *USERS[-2:])),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table, atomically so a running stream never reads a partial file."""
    for name, rows in tables.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, SCHEMAS[name].split(", "))
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        temp_path = data_dir / f"{name}.parquet" / "_draft"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(data_dir)


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def make_timestamp() -> datetime:
        """Return a timestamp biased toward midnight, so many events tie or fall exactly on a window boundary."""
        day = rng.choice([rng.randrange(60), 29, 32, 39, 46, 53])
        return datetime(2024, 2, 1) + timedelta(
            day, microseconds=rng.choice([0, 0, 0, 1, -1, 30_000_000, 9 * 10**9])
        )

    def make_user_id() -> int:
        return rng.choice(
            [BUSY_USER, rng.choice(USERS), rng.choice(USERS + OUT_OF_RANGE_USERS)]
        )

    def make_app_id() -> int:
        return rng.choice(
            [GAMES[0], rng.choice(GAMES[:25]), rng.choice(GAMES + BOUNDARY_GAMES)]
        )

    def make_minutes() -> int | None:
        return (
            rng.choice([None, -1, 0, 4, 5, 6, 120])
            if rng.random() < 0.3
            else rng.randrange(1, 600)
        )

    def simulate_redelivery(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
        return rng.sample(rows, len(rows))

    def make_response_rows(responses: list[tuple]) -> list[tuple]:
        fetch_ids = rng.sample(range(10**6), len(responses))
        return [
            (fetch_id, *key, make_timestamp(), make_payload(body))
            for fetch_id, (*key, body) in zip(fetch_ids, responses, strict=True)
        ]

    def make_payload(body: object) -> str | None:
        text = (
            body
            if isinstance(body, str)
            else json.dumps(body, indent=rng.choice([None, 1]))
        )
        return (
            rng.choice([*INVALID_PAYLOADS, text[:-1], text + "}", f"[{text}]"])
            if rng.random() < 0.15
            else text
        )

    def make_library(n_games: int) -> dict:
        entries = [
            {"appid": app_id, "playtime_forever": 0}
            for app_id in rng.sample(GAMES, n_games)
        ]
        bad_entries = [
            {},
            {"appid": "10"},
            {"appid": 10.5},
            {"appid": None},
            {"appid": [20]},
            30,
            None,
            [40],
            *entries[:1],
        ]
        games = {"games": entries + rng.sample(bad_entries, rng.choice([0, 0, 3]))}
        return {"response": rng.choice([games] * 8 + [{}, {"games": {"appid": 10}}])}

    def make_details(app_id: int) -> dict:
        name = rng.choice(["A", "A ", 'Ö"星\\\n'])
        data = {
            "name": name,
            "store_appid": app_id + 1,
            "header_image": "x",
            "age": ["?"],
        }
        data.pop(rng.choice([*data, *["nothing"] * 12]), None)
        bad_responses = [
            {"success": False},
            {"success": True},
            {"success": True, "data": []},
            {"success": "true"},
            None,
        ]
        response = (
            {"success": True, "data": data}
            if rng.random() < 0.75
            else rng.choice(bad_responses)
        )
        return {"notice": "hello", str(app_id + (rng.random() < 0.05)): response}

    def make_chart() -> str:
        keys = [
            *rng.choices(GAMES, k=rng.choice([3, 30])),
            "note",
            "-20",
            "0030",
            30,
            "1" * 19,
            "40\\n",
        ]
        return (
            "{"
            + ",".join(f'"{key}":{{"7":[]}}' for key in rng.sample(keys, len(keys)))
            + "}"
        )

    def make_vector() -> list[float]:
        """Return a vector drawn from a few distinct values, so scores are exact and often tie."""
        return (
            [0.0] * RANK
            if rng.random() < 0.08
            else [rng.randrange(-2, 3) / 4 for _ in range(RANK)]
        )

    crawl_rows = [
        (make_user_id(), make_app_id(), None, make_minutes(), make_timestamp())
        for _ in range(2500)
    ]
    crawl_rows += [(COLLECTOR, app_id, None, 50, make_timestamp()) for app_id in GAMES]
    crawl_rows += [(user_id, 5000, None, 7, make_timestamp()) for user_id in USERS] + [
        (USERS[0], 6000, 3, 2**31 - 1, make_timestamp())
    ]
    libraries = [
        (make_user_id(), make_library(rng.choice([0, 1, 5, 20]))) for _ in range(150)
    ] + [(COLLECTOR, make_library(135))] * 6
    shared_vector = make_vector()
    export_files = {
        "plain.csv": EXPORT_LINES,
        "_odd name=100%+é.csv": ["\ufeff" + EXPORT_LINES[7], *EXPORT_LINES],
        "blank.csv": [""],
    }
    return {
        "playtime": simulate_redelivery(crawl_rows),
        "export_lines": [
            (name, line_no, line)
            for name, lines in export_files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        "playtime_updates": simulate_redelivery(
            [
                (
                    i,
                    make_user_id(),
                    make_app_id(),
                    make_minutes(),
                    rng.random() < 0.2,
                    make_timestamp(),
                    make_timestamp(),
                )
                for i in range(600)
            ]
        ),
        "play_sessions": simulate_redelivery(
            [
                (
                    i,
                    make_user_id(),
                    make_app_id() if i % 20 else None,
                    make_timestamp(),
                    make_minutes(),
                    make_timestamp(),
                )
                for i in range(1, 3000)
            ]
        ),
        "page_requests": simulate_redelivery(
            [
                (i, make_timestamp(), raw_id)
                for i, raw_id in enumerate(
                    [str(make_user_id()) for _ in range(150)] + RAW_USER_IDS
                )
            ]
        ),
        "library_responses": make_response_rows(libraries),
        "detail_responses": make_response_rows(
            [(app_id, make_details(app_id)) for app_id in rng.choices(GAMES, k=600)]
        ),
        "chart_responses": make_response_rows([(make_chart(),) for _ in range(25)])
        + [(10**6, datetime(2024, 5, 1), "{}")],
        "user_factors": [
            (user_id - USER_ID_OFFSET, make_vector())
            for user_id in USERS[:45] + USERS[-2:]
        ],
        "game_factors": [
            (app_id, shared_vector if app_id % 170 == 0 else make_vector())
            for app_id in GAMES[:12] + GAMES[16:]
        ],
    }
