"""Small test datasets. All rows and malformed files are synthetic."""

import random
from datetime import datetime, timedelta
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq

from rostervault.model import INPUT_TABLES
from tests.support import make_arrow_table

HEADER = "group_id,user_id,user_id_from,event,datetime"
BOM = chr(0xFEFF)
LOADED_AT = datetime(2021, 2, 1)

EXAMPLE_CSV = f"""{HEADER}
10,1,,create,2021-01-01 10:00:00
10,2,1," ADD ",2021-01-02 10:00:00
10,3,,add,2021-01-03 10:00:00
10,3,,add,2021-01-03 10:00:00
10,2,,leave,2021-01-04 10:00:00
10,4,,leave,2021-01-05 10:00:00
20,2,,add,
20,2,,ban,2021-01-06 10:00:00
20,99,,add,2021-01-07 10:00:00
77,1,,add,2021-01-08 10:00:00
,1,,add,2021-01-09 10:00:00
20,3,,add,not-a-date
"""

_VALID_LINE = "1,2,,add,2024-07-01 10:00:00"
EDGE_CASE_FILES = {
    "plain.csv": f"{HEADER}\n{_VALID_LINE}\n3,4,2,leave,2024-07-02 10:00:00\n".encode(),
    "sub dir/crlf+50%.csv": f"{HEADER}\r\n{_VALID_LINE}\r\n\r\nbad line\r\n{_VALID_LINE}".encode(),
    "cut_in_line_end.csv": f"{HEADER}\r\n{_VALID_LINE}\r\nbad line\r".encode(),
    "lone_cr.csv": f"{HEADER}\n1,2,,a\rdd,\n\n\n5,6,,add,\n".encode(),
    "marked.csv": f"{BOM}{HEADER}\n{_VALID_LINE}\n".encode(),
    "marked_and_cut.csv": f"{BOM}{HEADER}\n{_VALID_LINE}\n1,2,,вступил".encode()[:-1],
    "only_mark.csv": BOM.encode(),
    "only_header.csv": HEADER.encode(),
    "only_line_feed.csv": b"\n",
    "empty.csv": b"",
    "blank_first_line.csv": f"\n{HEADER}\n{_VALID_LINE}\n".encode(),
    "no_header.csv": f"{_VALID_LINE}\n2,3,,add,\n".encode(),
    "late_cyrillic.csv": (
        f"{HEADER}\n" + f"{_VALID_LINE}\n" * 40 + "х,2,,вступил,\n"
    ).encode("cp1251"),
    "latin.csv": f"{HEADER}\n1,2,,invité,\n1,\x98é,,add,\n".encode("latin-1"),
    "reordered.csv": b' EVENT,"user_id",x,group_id,datetime,user_id_from\nadd,5,,2,,3\nadd,5,,2\n',
    "swapped.csv": b"user_id,group_id,user_id_from,event,datetime\n7,1,,add,\n",
    "named_twice.csv": f"{HEADER},event\n{_VALID_LINE},add\n".encode(),
    "banner.csv": f"# {'👋 note ' * 60}\n{HEADER}\n1,x,,{'long ' * 3000},\n".encode(),
}

_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "NA",
    "NULL",
    "NaN",
    "na",
    " 2",
    "+3",
    "-4",
    "005",
    "6.0",
    "6.00",
    "6.5",
]
_EDGE_CASE_IDS += [
    "1e1",
    "x",
    "٣",
    "9223372036854775807",
    "9223372036854775808",
    "9007199254740993.0",
]
_EDGE_CASE_EVENTS = [
    None,
    "",
    "ADD",
    " Leave\t",
    "add\xa0",
    "NA",
    "ban",
    "аdd",
    "le ave",
    "ВСТУПИЛ",
]
_EDGE_CASE_EVENTS += [
    "a,b",
    '"leave"',
    "mod\\kick",
    "👋" * 10,
    "👋" * 11,
    "n" * 200 + "a",
    "N" * 200 + "b",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "NULL",
    "2024-07-01T10:00:00",
    "2024-07-01 10:00:00.123456789",
    "pending",
]
_EDGE_CASE_TIMESTAMPS += [
    " 2024-07-02 10:00:00\t",
    "[2024-07-02 10:00:00]",
    "at 2024-07-02 10:00:00",
]
_EDGE_CASE_TIMESTAMPS += [
    "2024-07-02",
    "2023-02-29 10:00:00",
    "2024-07-01 24:00:00",
    "2024-07-01 10:00:60",
]
_EDGE_CASE_TIMESTAMPS += [
    "2024-03-10 02:30:00",
    "2024-07-01 10:00:00.",
    "2024-07-01 10:00:00+03:00",
]


def compute_hash_key(*key_parts: int) -> int:
    """Compute the vault's hash key without Spark."""
    return int(md5("|".join(map(str, key_parts)).encode()).hexdigest()[:15], 16)


def make_link_row(user_id: int, group_id: int) -> tuple[int, int, int]:
    hub_keys = compute_hash_key(user_id), compute_hash_key(group_id)
    return compute_hash_key(*hub_keys), *hub_keys


def write_dataset(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        arrow_table = make_arrow_table(tables.get(spec.name, []), spec.ddl)
        pq.write_table(arrow_table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_example_tables() -> dict[str, list[tuple]]:
    """Build a dataset small enough to verify by hand: a twelve-row log file, hubs and messages."""
    registration_dates = {
        10: datetime(2020, 1, 1),
        20: datetime(2020, 2, 1),
        30: datetime(2020, 3, 1),
    }
    messages = [(100, 1, 10), (101, 1, 10), (102, 2, 20), (103, 5, 20), (104, 3, None)]
    staged_rows = [
        (10, 1, None, "create", 1),
        (10, 2, 1, "add", 2),
        (10, 3, None, "add", 3),
    ]
    staged_rows += [
        (10, 3, None, "add", 3),
        (10, 2, None, "leave", 4),
        (10, 4, None, "leave", 5),
    ]
    staged_rows += [
        (20, 2, None, "add", None),
        (20, 2, None, None, 6),
        (20, 99, None, "add", 7),
    ]
    staged_rows += [(77, 1, None, "add", 8)]
    return {
        "log_files": [("log.csv", LOADED_AT, EXAMPLE_CSV.encode())],
        "file_manifest": [("log.csv", "log.csv", None), ("lost.csv", "lost.csv", 9)],
        "group_log": [
            (*row, day and datetime(2021, 1, day, 10), LOADED_AT, "s3")
            for *row, day in staged_rows
        ],
        "dialogs": messages,
        "h_users": [(compute_hash_key(user), user) for user in range(1, 6)],
        "h_groups": [
            (compute_hash_key(group), group, registration_dates.get(group))
            for group in (10, 20, 30, 40)
        ],
        "l_user_message": [
            (compute_hash_key(user), compute_hash_key(message))
            for message, user, _ in messages
        ],
        "l_groups_dialogs": [
            (compute_hash_key(g), compute_hash_key(message))
            for message, _, g in messages
            if g
        ],
    }


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables from few IDs and timestamps to force ties, duplicates and edge cases."""
    rng = random.Random(seed)
    users = [*range(-1, 26), 2**53 + 1]
    groups = list(range(1, 16))
    # Cover the exact start of a snapshot and the hours around both daylight saving transitions.
    base_times = [
        datetime(2021, 12, 31, 23, 50),
        datetime(2023, 4, 1),
        datetime(2023, 11, 5, 1, 30),
    ]
    base_times += [datetime(2024, 3, 9, 2, 30), datetime(2024, 3, 10, 1, 55)]
    offsets_us = [0, 1, 600_000_000, 1_200_000_001, 86_400_000_000, 86_400_000_001]
    timestamps = [None] * 2 + [
        base + timedelta(microseconds=offset)
        for base in base_times
        for offset in offsets_us
    ]
    load_times = [datetime(2023, 4, 8), datetime(2023, 4, 9, 12), datetime(2024, 3, 11)]
    events = (
        ["add"] * 7
        + ["leave"] * 4
        + ["create", "create", None, " ADD", "", "an overlong one"]
    )

    def sample_skewed(values: list):
        return values[min(rng.randrange(len(values)) for _ in range(3))]

    def generate_lineage() -> tuple:
        return rng.choice([*load_times, None]), rng.choice(
            ["s3", "s3", None, "r" * 20, "r" * 21]
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 8)

    def generate_event() -> tuple:
        inviter = rng.choice([None, sample_skewed(users)])
        pair = sample_skewed(groups), sample_skewed(users)
        return *pair, inviter, rng.choice(events), rng.choice(timestamps)

    log = [generate_event() for _ in range(600)]
    for inviter, gap in (
        (3, timedelta(minutes=10)),
        (4, timedelta(minutes=10, microseconds=1)),
    ):
        log += [
            (4 + n % 2, n, inviter, "add", base_times[4] + n * gap) for n in range(12)
        ]
    log += [
        (15, users[-1], 77, "add", base_times[0]),
        (2, users[-1], None, "add", base_times[1]),
    ]
    log = add_duplicates(
        [(*row, rng.choice(load_times), "s3") for row in add_duplicates(log)]
    )
    rng.shuffle(log)

    links = [make_link_row(row[1], row[0]) for row in rng.sample(log, 70)]
    links += [
        make_link_row(user, group) for group in (8, 9, 10) for user in range(8, 24)
    ]
    links += [make_link_row(user, 11) for user in range(12, 28)]
    links += [
        (make_link_row(user, 1)[0], *make_link_row(user, 2)[1:]) for user in (0, 1, 12)
    ]
    history = [
        (make_link_row(u, g)[0], *rest[:3]) for g, u, *rest in rng.sample(log, 250)
    ]
    history += [(rng.choice(links)[0], *generate_event()[2:]) for _ in range(40)]

    def generate_message() -> tuple:
        author = rng.choice([None, *[sample_skewed(users)] * 9])
        group = rng.choice([None, 99, *[sample_skewed(groups)] * 9])
        return rng.randrange(260), author, group, rng.choice(timestamps)

    dialogs = add_duplicates([generate_message() for _ in range(300)])
    user_message_links = [
        (compute_hash_key(u), compute_hash_key(m))
        for m, u, _, _ in dialogs[:200]
        if u is not None
    ]
    group_message_links = [
        (compute_hash_key(g), compute_hash_key(m))
        for m, _, g, _ in dialogs[40:240]
        if g is not None
    ]

    def maybe_inject_edge_case(valid_value: str, edge_cases: list) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.25 else valid_value

    raw_rows = [
        (
            *(
                maybe_inject_edge_case(str(rng.randrange(1, 14)), _EDGE_CASE_IDS)
                for _ in range(3)
            ),
            maybe_inject_edge_case(rng.choice(["add", "leave"]), _EDGE_CASE_EVENTS),
            maybe_inject_edge_case("2024-07-01 10:00:00", _EDGE_CASE_TIMESTAMPS),
        )
        for _ in range(500)
    ]
    quoted_lines = [
        ",".join('"' + (v or "").replace('"', '""') + '"' for v in row)
        for row in raw_rows
    ]
    unquoted_lines = [",".join(value or "" for value in row) for row in raw_rows]
    files = {
        **EDGE_CASE_FILES,
        "quoted.csv": "\n".join(
            [HEADER, *quoted_lines, '1,2,"3,add,', '1,2,,add,"']
        ).encode(),
        "unquoted.csv": "\r\n".join([HEADER, *unquoted_lines]).encode(),
        "again.csv": EDGE_CASE_FILES["plain.csv"],
        "Again.csv": EDGE_CASE_FILES["plain.csv"],
        "also_empty.csv": b"",
    }
    manifest = [
        (key, key.rpartition("/")[2], rng.choice([None, 0, 1, len(content)]))
        for key, content in files.items()
        if key != "again.csv"
    ]
    manifest += [("lost.csv", "lost.csv", 5), ("latin.csv", "plain.csv", None)]
    manifest += [
        ("marked.csv", "../escape.csv", None),
        ("swapped.csv", "_hidden:1", None),
    ]

    registration_dates = [None, *base_times[:3]]
    return {
        "log_files": [
            (key, rng.choice(load_times[:2]), data) for key, data in files.items()
        ],
        "file_manifest": add_duplicates(manifest),
        "raw_group_log": [
            (row_number, *row)
            for row_number, row in enumerate(add_duplicates(raw_rows), start=1)
        ],
        "erasure_requests": [(user,) for user in (0, 0, 2, 5, 6, 12, 2024, 2**53 + 1)],
        "group_log": log,
        "dialogs": dialogs,
        "h_users": [
            (compute_hash_key(u) + (u == 5), u, *generate_lineage())
            for u in users
            if u not in (2, 9)
        ],
        "h_groups": [
            (
                compute_hash_key(g),
                g,
                rng.choice(registration_dates),
                *generate_lineage(),
            )
            for g in groups
            if g != 3
        ],
        "l_user_group_activity": add_duplicates(
            [(*row, *generate_lineage()) for row in links]
        ),
        "s_auth_history": add_duplicates(
            [(*row, *generate_lineage()) for row in add_duplicates(history)]
        ),
        "l_user_message": [
            (*row, *generate_lineage()) for row in add_duplicates(user_message_links)
        ],
        "l_groups_dialogs": [
            (*row, *generate_lineage()) for row in add_duplicates(group_message_links)
        ],
    }
