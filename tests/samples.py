"""Test data builders. All names, addresses and malformed content are synthetic."""

import gzip
import itertools
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.silver.cleaning import clean, parse_event_time
from forgelake.sources.inputs import input_path
from forgelake.sources.schemas import (
    FORK,
    INPUT_TABLES,
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PUSH,
    STAR,
)

START = datetime(2025, 1, 1)

# Make small inputs use the same plans as large ones: no partition coalescing and no automatic broadcast joins.
NO_COALESCE_OR_BROADCAST = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Lines that do not parse as a single JSON object.
NON_OBJECT_JSON_LINES = ("[]", "null", "12", '"text"', '[{"id":"1"}]', "true")
INVALID_JSON_LINES = (
    "plain text",
    '{"id":"1"',
    '{"id":"1"} and more',
    '{"id":"1"}{"id":"2"}',
    '{"id":"1"},{"id":"2"}',
    '{"id":"1"}]',
    "{'id':'1'}",
    '{"id":01}',
    '{"id":"\\q"}',
    "1 2",
    '{"id":"7","created_at":"t"},{"end_of_checked_line":true}]} junk',
)

_ids = itertools.count(1)


def make_timestamp(seconds=0, days=0):
    return START + timedelta(days=days, seconds=seconds)


def at(seconds=0, days=0):
    return make_timestamp(seconds, days).strftime("%Y-%m-%dT%H:%M:%SZ")


def commit(sha, email=None, name=None, message=None):
    return {"sha": sha, "author": {"email": email, "name": name}, "message": message}


def event(
    created_at=at(),
    kind=PUSH,
    actor=1,
    repo=1,
    *,
    login="ada",
    name="org/app",
    file="2025-01-01-0.json",
    **fields,
):
    """Build a nested event. ``fields`` may set ``id``, ``public``, ``line_no`` and any payload field."""
    sequence_number = next(_ids)
    return {
        "id": fields.pop("id", f"e{sequence_number:07d}"),
        "type": kind,
        "actor": {"id": actor, "login": login, "display_login": login},
        "repo": {"id": repo, "name": name},
        "public": fields.pop("public", True),
        "created_at": created_at,
        "source_file": file,
        "line_no": fields.pop("line_no", sequence_number),
        "payload": fields,
    }


def to_json_line(record):
    return json.dumps(
        {
            key: value
            for key, value in record.items()
            if key not in ("source_file", "line_no")
        }
    )


def make_bronze_lines(lines_by_file):
    """Build ``bronze_lines`` rows from a mapping of file names to lists of lines."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_requests(*urls):
    return [
        {"request_id": request_id, "url": url, "requested_at": START}
        for request_id, url in enumerate(urls)
    ]


def make_downloads(*names_and_contents):
    return [
        {
            "fetch_id": fetch_id,
            "file_name": name,
            "fetched_at": START,
            "http_status": 200,
            "content": content,
        }
        for fetch_id, (name, content) in enumerate(names_and_contents)
    ]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    )


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def make_raw_events_df(spark, events):
    return make_input_df(spark, "raw_events", events)


def build_clean_df(spark, events):
    return clean(make_raw_events_df(spark, events))


def build_timestamped_df(spark, events):
    return parse_event_time(build_clean_df(spark, events))


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            input_path(data_dir, table_name),
        )
    return str(data_dir)


def write_edge_case_tables(data_dir, seed=7):
    """Write small tables with many ties, nulls, hot keys, boundary timestamps and malformed records."""
    rng = random.Random(seed)
    archives = [
        gzip.compress("\n".join(_generate_edge_case_lines(rng, 40)).encode())
        for _ in range(5)
    ]
    file_names = [
        "2025-01-01-0_1.json",
        "2025-01-01-1.json",
        "2025-01-01-10_1.json",
        "2025-01-02-2_x.json",
    ]
    edge_case_names = [
        "2025-02-30-1.json",
        "_hidden.json",
        "copia año+100%.json",
        "a:b [1]*.gz",
        ".placeholder",
    ]
    blobs = [
        f"bronze/{name}"
        for name in (
            *file_names,
            *edge_case_names,
            "2025-01-01-0_2.json",
            "2025-01-01-01.json",
        )
    ]
    blobs += [
        "bronze/retry/2025-01-01-3.json",
        "Bronze/a.json",
        "bronze",
        "golden/a",
        "silver/.placeholder",
    ]
    labels = [
        ("ada", False, 58),
        ("run[bot]", True, 59),
        ("émile", None, 50),
        ("gone", True, 50),
    ]
    return write_tables(
        data_dir,
        raw_events=_generate_edge_case_events(rng, 1500, ids=1400),
        incoming_events=_generate_edge_case_events(rng, 300, ids=2500, chunk=5),
        bronze_lines=make_bronze_lines(
            {
                name: _generate_edge_case_lines(rng, 40)
                for name in (*file_names, *edge_case_names)
            }
        ),
        download_manifest=make_requests(
            *(f"https://files.example/2025-01-0{day}-0.json.gz" for day in "112345")
        ),
        landing_archives=make_downloads(
            ("2025-01-01-0.json.gz", archives[0]),
            ("2025-01-01-0.json.gz", archives[1]),
            ("2025-01-02-0.json.gz", archives[2]),
            ("2025-01-02-0.json.gz", archives[3][:-9]),
            ("2025-01-03-0.json.gz", None),
            ("2025-01-04-0.json.gz", gzip.compress(b"")),
            ("stray.json.gz", archives[4]),
        ),
        blob_listing=[
            {
                "blob_name": name,
                "size_bytes": rng.choice([0, 7, 2**33]),
                "modified_at": START,
            }
            for name in blobs
        ],
        login_labels=[
            {
                "login": login,
                "is_automated": is_automated,
                "labelled_at": make_timestamp(days=days),
            }
            for login, is_automated, days in labels
        ],
    )


def _generate_edge_case_events(rng, count, ids, chunk=1):
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_skewed_key(cardinality):
        return maybe_null(
            1 if rng.random() < 0.33 else rng.choice([-1, 2**40, *range(cardinality)])
        )

    def random_timestamp():
        if rng.random() < 0.05:
            malformed = [
                "",
                "2025-02-30T01:00:00Z",
                "2025-01-20T24:00:00Z",
                "2025-01-20 01:00:00",
                "2025-1-2",
            ]
            return rng.choice(
                [*malformed, "2025-01-20T01:00:00Z\n", "1969-12-31T23:59:59Z"]
            )
        seconds = rng.choice(
            [0, 0, 1, 600, 601, 1201, 1800, 3599, 3600, 5401, 84600, 85800, 86399]
        )
        return maybe_null(
            at(
                seconds,
                days=rng.choice(
                    [13, 13, 13, 14, 14, 14, *range(10, 20), 27, 30, 31, 34, 35, 41]
                ),
            )
        )

    def random_file_name():
        stem = f"2025-01-{rng.randrange(10, 16)}-{rng.choice(['0', '1', '10', '23', '24', '01'])}"
        return f"{rng.choice([stem, 'other'])}_{chunk}.json"

    def random_commits():
        emails = [f"{letter}@mail.example" for letter in "abcdefghijK"] + [
            " A@mail.example ",
            "",
        ]
        messages = ["", "Fix parser\r\nbody", "\nTidy cache", "Añadir índice más"]
        commits = []
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            email_index = rng.randrange(len(emails))
            name = rng.choice(
                [f"Name {email_index // 3}", f"name {email_index // 3} ", ""]
            )
            sha = maybe_null(f"s{rng.randrange(150)}")
            commits.append(
                maybe_null(
                    commit(
                        sha,
                        maybe_null(emails[email_index]),
                        maybe_null(name),
                        maybe_null(rng.choice(messages)),
                    )
                )
            )
        return maybe_null(commits)

    events = []
    for line_no in range(count):
        record = event(
            random_timestamp(),
            maybe_null(
                rng.choice(
                    [
                        PUSH,
                        PUSH,
                        STAR,
                        STAR,
                        FORK,
                        PULL_REQUEST,
                        ISSUE,
                        ISSUE_COMMENT,
                        "pushevent",
                    ]
                )
            ),
            random_skewed_key(10),
            random_skewed_key(12),
            login=maybe_null(
                rng.choice(
                    [
                        "Ada",
                        "ada",
                        "ada ",
                        "Run[BOT]",
                        "ÉMILE",
                        "",
                        "😀",
                        "￿",
                        *"bcdefg",
                    ]
                )
            ),
            name=maybe_null(
                rng.choice(
                    [
                        "Org/App",
                        "org/app",
                        "org/lib",
                        "/x",
                        "solo",
                        "",
                        "Жук/a/b",
                        *"hijklm",
                    ]
                )
            ),
            file=random_file_name(),
            id=maybe_null(str(rng.randrange(ids))),
            public=maybe_null(rng.random() < 0.8),
            line_no=line_no,
            push_id=maybe_null(rng.randrange(3)),
            commits=random_commits(),
            action=maybe_null(
                rng.choice(
                    ["opened", "opened", "closed", "closed", "reopened", "Closed"]
                )
            ),
            number=maybe_null(rng.randrange(5)),
            forkee=maybe_null({"id": random_skewed_key(40), "full_name": "x/y"}),
        )
        events.append(
            {
                **record,
                **{
                    struct: maybe_null(record[struct])
                    for struct in ("actor", "repo", "payload")
                },
            }
        )
    return events + rng.sample(events, count // 20)


def _generate_edge_case_lines(rng, count):
    type_mismatches = [
        {"actor": "someone"},
        {"actor": {"id": "12", "login": "Kept"}},
        {"repo": {"id": 1.5, "name": "Kept/Too"}},
        {"repo": [{"id": 1}]},
        {"public": "true"},
        {
            "id": {"x": 1},
            "type": [1],
            "actor": {"id": 3, "login": True, "display_login": "true"},
        },
        {"created_at": False, "repo": {"id": 3, "name": "[kept]"}},
        {"payload": {"commits": {"sha": "a"}, "push_id": 4}},
        {"payload": {"commits": [1, None, {"author": "x"}], "push_id": False}},
        {"extra": [[-1.5e3, {"say 1: 2": None}], "a\\"]},
    ]
    lines = [
        to_json_line(record)
        for record in _generate_edge_case_events(rng, count, ids=150)
    ]
    lines += [
        to_json_line({**event(id=str(rng.randrange(150))), **overrides})
        for overrides in type_mismatches
    ]
    lines += [
        "",
        " \t",
        "{}",
        f" {to_json_line(event())}\t",
        *NON_OBJECT_JSON_LINES,
        *INVALID_JSON_LINES,
    ]
    rng.shuffle(lines)
    return lines
