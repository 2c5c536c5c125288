"""Builders for small test tables. All names, URLs and text, including malformed values, are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from postlake.schemas import LAKE_COLUMNS
from postlake.sources.datasets import TABLE_COLUMNS

# The evening before daylight saving time ends in the test session's time zone.
START = datetime(2024, 11, 2, 22, tzinfo=timezone.utc)
START_SECONDS = int(START.timestamp())

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_LEGACY_COLUMN_TYPES = {
    "ts": "double",
    "score": "double",
    "vote_ratio": "string",
    "subreddit_subscriber_count": "bigint",
}
_TABLE_COLUMNS = {
    "post_lake": LAKE_COLUMNS,
    "early_lake": {
        **{name: dtype for name, dtype in LAKE_COLUMNS.items() if name != "wls"},
        **_LEGACY_COLUMN_TYPES,
        "nsfw": "boolean",
    },
    **TABLE_COLUMNS,
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in _TABLE_COLUMNS[table_name].items()
        ),
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every table to a directory as Parquet. Tables that are not supplied are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in _TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def land_file(output_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Atomically add a Parquet file to a directory, so running streams never see a partial file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), output_dir / f".{file_name}")
    (output_dir / f".{file_name}").rename(output_dir / file_name)
    return str(output_dir)


def make_hit(**fields) -> dict:
    return {
        "data": {
            "title": "a title",
            "selftext": "",
            "score": 1,
            "upvote_ratio": 0.5,
            **fields,
        }
    }


def make_listing(*children) -> str:
    return json.dumps({"kind": "Listing", "data": {"children": list(children)}})


def make_response(
    response_id: int,
    body: str | None,
    topic: str = "boats",
    run_id: int = 1,
    **overrides,
) -> dict:
    return {
        "response_id": response_id,
        "run_id": run_id,
        "topic": topic,
        "fetched_at": START,
        "body": body,
        **overrides,
    }


def make_message(
    offset: int, topic: str = "boats", minutes: float = 0, **fields
) -> dict:
    payload = json.dumps({name.upper(): value for name, value in fields.items()})
    published_at = START + timedelta(minutes=minutes)
    return {
        "msg_offset": offset,
        "topic": topic,
        "published_at": published_at,
        "msg_key": "data",
        "msg_value": payload,
    }


_TOPICS = [
    "boats",
    "boats",
    "boats",
    "Boats",
    " boats",
    "boatsheds",
    "007",
    "",
    "çay",
    "a/b=c%",
    "r/x",
]
_AUTHORS = [
    "ada",
    "ada",
    "Ada",
    "ada ",
    "",
    "[deleted]",
    "007",
    "žofia",
    "bo",
    "🚂",
    "ﬁn",
    None,
]
_URLS = [
    "https://a.example/1",
    "https://a.example/2",
    'https://a.example/"3"',
    "",
    None,
]
_SUBREDDITS = ["boats", "BOATS", "knots", "sails", "çay", "", None]
_WORDS = (
    "oar oar oar Oar sail mast knot 42 café cafe CAFÉ Врумель 雲舟灯 é 🌱 a_b r/boats R/Knots /r/sails r/boatsheds "
    'car/bus r/r/x r/çay r/007 //rr "quoted" back\\slash {"index":{"_index":'
).split()
_BAD_LOAD_TIMES = [
    "n/a",
    "",
    "2024",
    "2024-02-30",
    "2024-11-03 25:00:00",
    "2024-11-03 10:00",
    "2024-11-03\n",
    None,
]
_BAD_JSON = [
    None,
    "",
    "ping",
    "null",
    "[]",
    '[{"TS": 1}]',
    '"text"',
    "7",
    '{"TITLE": "cu',
    "{} {}",
    "{'TS': 1}",
]


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice([None, "", "[removed]", "oar", "oar sail"])
    words = rng.choices(_WORDS, k=rng.randint(1, 6))
    return "".join(
        word + rng.choice([" ", " ", "\n", "\r\n", "\t", ", "]) for word in words
    )


def _random_load_time(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_BAD_LOAD_TIMES)
    loaded_at = START + timedelta(hours=rng.choice([0, 1, 2, 7, 8, 26, 27, 100, 300]))
    formats = ["%Y-%m-%d %H:%M:%S"] * 4 + [
        "%Y-%m-%d",
        " %Y-%m-%dT%H:%M:%S.25Z ",
        "%Y-%m-%dT%H:%M:%S+03:00",
    ]
    return loaded_at.strftime(rng.choice([*formats, "%Y-%m-%d %H:%M:%S.5-05:30"]))


def _random_creation_time(rng: random.Random) -> int:
    return START_SECONDS + rng.choice(
        [0, 0, 5, 1800, 3601, 5401, 9000, -86400, -86400 * 7, -86400 * 8, -86400 * 40]
    )


def _generate_lake_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(150):
        ts = rng.choice(
            [str(_random_creation_time(rng))] * 8
            + ["0", "007", "unknown", "", "1730584800000", " 5", None]
        )
        topic = rng.choice([*_TOPICS, None])
        url = rng.choice(_URLS)
        author = rng.choice(_AUTHORS)
        post_key = {"topic": topic, "url": url, "user_name": author, "ts": ts}
        revisions = [
            {"title": _random_text(rng), "text": _random_text(rng)} for _ in range(2)
        ]
        for _ in range(rng.choice([1, 1, 2, 3, 12])):
            row = {
                **post_key,
                **rng.choice(revisions),
                "filename": rng.choice(["batch-1", None]),
                "etl_date": _random_load_time(rng),
                "score": rng.choice([None, -3, 0, 1, 1, 2.5, 900]),
                "vote_ratio": rng.choice([None, 0, 0.75, 1, 75, -0.5]),
                "subreddit": rng.choice(_SUBREDDITS),
                "subreddit_type": rng.choice(["public", "user", None]),
                "subreddit_subscriber_count": rng.choice(
                    [None, 0, 10, 10, 2**31 - 1, -(2**31)]
                ),
            }
            rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_legacy_lake_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "topic": rng.choice(_TOPICS),
            "etl_date": _random_load_time(rng),
            "ts": rng.choice([None, 0.0, 1729555200.0, 1729555200.75]),
            "score": rng.choice([None, 3.0, 0.1]),
            "vote_ratio": ratio,
            "subreddit_subscriber_count": rng.choice([None, 5, 2**31]),
        }
        for ratio in [
            None,
            "0.5",
            " 0.25 ",
            "1",
            "-.5",
            "0,5",
            "",
            "n/a",
            "NaN",
            "Infinity",
            "1f",
            "0x1p3",
        ]
    ]


def _messages(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(90):
        topic = rng.choice(_TOPICS)
        url = rng.choice(_URLS)
        author = rng.choice(_AUTHORS)
        post_key = {
            "url": url,
            "user_name": author,
            "ts": rng.choice([_random_creation_time(rng) + 0.5] * 9 + [None]),
        }
        for _ in range(rng.choice([1, 2, 6])):
            fields = {
                "title": _random_text(rng),
                "text": _random_text(rng),
                "score": rng.choice([None, 0, 5, 10, 12.5, 400]),
                "nsfw": rng.choice([None, False, False, True]),
                "subreddit": rng.choice(_SUBREDDITS),
                "subreddit_subscriber_count": rng.choice([7, 2**31, 10**30]),
                "wls": rng.choice([None, 6]),
                "media": rng.choice([{"TITLE": "nested"}, ["list"], 1.5]),
            }
            sampled_fields = {
                name: value for name, value in fields.items() if rng.random() < 0.85
            }
            rows.append(
                make_message(
                    0,
                    topic,
                    rng.choice([0, 0.004, 60, 60, 120, 450, 510, 1800]),
                    **post_key,
                    **sampled_fields,
                )
            )
    rows += [
        {**make_message(0, rng.choice(_TOPICS)), "msg_value": payload}
        for payload in [*_BAD_JSON, "{}", ' {"ts": 1} ']
    ]
    rng.shuffle(rows)
    return [{**row, "msg_offset": 3 * i} for i, row in enumerate(rows)]


def _random_listing_child(rng: random.Random, created: int) -> object:
    if rng.random() < 0.04:
        return rng.choice([None, 7, {}, {"data": None}, {"data": "text"}, ["list"]])
    fields = {
        "created": rng.choice([created + rng.choice([0, 0.5, 30])] * 9 + [None]),
        "title": _random_text(rng),
        "selftext": _random_text(rng),
        "score": rng.choice([3, 3, 3, -1, 2.5, "12", "hidden", "NaN", "", None]),
        "upvote_ratio": rng.choice([0.5, 0.5, 0.5, 1, 1e-7, "0.9", "0,9", None]),
        "author": rng.choice(_AUTHORS),
        "url": rng.choice(_URLS),
        "subreddit": rng.choice(_SUBREDDITS),
        "subreddit_subscribers": rng.choice([None, 2**40]),
        "over_18": rng.choice([True, False]),
        "parent_list": [{"title": "nested", "score": "nested"}],
    }
    return {
        "data": {name: value for name, value in fields.items() if rng.random() < 0.97}
    }


def _generate_polls(rng: random.Random) -> tuple[list[dict], list[dict]]:
    keyword_lists = [
        "boats,çay",
        "boats,,boats,",
        " boats,Boats,007",
        "boatsheds,a/b=c%,r/x",
        "",
        None,
    ]
    runs = [
        {
            "run_id": run_id,
            "collector_id": run_id % 2,
            "started_at": START + timedelta(hours=run_id // 4),
            "keywords": rng.choice(keyword_lists),
            "keyword_override": rng.choice([None] * 12 + keyword_lists),
        }
        for run_id in range(16)
    ]
    wrong_schema_bodies = [
        '{"data": {"children": null}}',
        '{"data": {"children": {}}}',
        '{"data": []}',
    ]
    invalid_bodies = [*_BAD_JSON, *wrong_schema_bodies, make_listing() + "x"]
    responses = []
    for i in range(90):
        run_id, created = rng.randint(0, 16), START_SECONDS + 30 * rng.randint(0, 9)
        children = [
            _random_listing_child(rng, created)
            for _ in range(rng.choice([0, 1, 3, 3, 99, 100, 101]))
        ]
        body = invalid_bodies[i] if i < len(invalid_bodies) else make_listing(*children)
        fetched_at = START + timedelta(
            hours=run_id // 4, milliseconds=rng.choice([0, 0, 400, 1500])
        )
        responses.append(
            make_response(
                i,
                body,
                rng.choice(_TOPICS),
                run_id,
                fetched_at=fetched_at,
                http_status=200,
            )
        )
    return runs, responses


def _generate_statements(rng: random.Random) -> list[dict]:
    days = [date(2024, 11, day) for day in (2, 3, 3, 4, 10, 20)] + [None]
    setup_statements = [
        ("create_tag", "0_EMPTY"),
        ("create_branch", "early"),
        ("append", "early"),
        ("append", "main"),
    ]
    verbs = (
        ["append"] * 4
        + ["create_branch"] * 3
        + ["drop_branch", "drop_branch", "create_tag", "merge"]
    )
    ref_names = ["main", "main", "Main", "early", "trial", "trial", "7", "", None]
    statements = setup_statements + [
        (rng.choice(verbs), rng.choice(ref_names)) for _ in range(45)
    ]
    return [
        {
            "statement_id": 5 * i - 10,
            "issued_at": START + timedelta(hours=i // 2),
            "verb": verb,
            "ref_name": ref_name,
            "from_day": rng.choice(days[:3] + days),
            "to_day": rng.choice(days),
        }
        for i, (verb, ref_name) in enumerate(statements)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables, using low-cardinality values to cover combinations of ties, duplicates and nulls."""
    rng = random.Random(seed)
    runs, responses = _generate_polls(rng)
    terms = [
        "oar",
        "oar oar",
        "OAR, sail!",
        "sail oar",
        "sail oar",
        "café",
        "врумель 雲舟灯",
        "oar zzz",
        "r/boats",
    ]
    terms += ["?!", "", None]
    searches = [(text, mode) for text in terms for mode in ("all", "any")] + [
        ("oar sail", None),
        ("oar sail", "ALL"),
    ]
    tables = {
        "post_lake": _generate_lake_rows(rng),
        "early_lake": _generate_legacy_lake_rows(rng),
        "topic_messages": _messages(rng),
        "poll_runs": runs,
        "search_responses": responses,
        "saved_searches": [
            {"search_id": i, "terms": text, "match_mode": mode}
            for i, (text, mode) in enumerate(searches)
        ],
        "version_statements": _generate_statements(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
