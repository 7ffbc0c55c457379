"""Small edge-case tables with nulls, blanks, ties, duplicates, and a hot key holding a third of the rows.

All data is synthetic, including the malformed payloads and the addresses.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "time": pa.timestamp("us"),
    "": pa.string(),
}
_COLUMNS = {
    "movies_raw": "row_id:long id name score category release_date rating_num summary crawled_at:time",
    "catalog_files": "file_id:long path content",
    "movie_feed": "message_id:long sent_at:time payload",
    "text_lines": "line_id:long file_name line",
    "documents": "doc_id:long text",
    "api_requests": "request_id:long ts:time logged_at:time pod remote_addr method path content_type body",
    "load_runs": "run_id:long url planned_requests:int concurrency:int timeout_sec:double",
    "load_samples": "sample_id:long run_id:long sent_at:time finished_at:time status:int error",
    "part": "p_partkey:long p_name p_type p_retailprice:double",
}
SCHEMAS = {
    table: pa.schema(
        [
            (column.partition(":")[0], _TYPES[column.partition(":")[2]])
            for column in columns.split()
        ]
    )
    for table, columns in _COLUMNS.items()
}

_IDS = [None, "", "  ", "\t", "007", "gen-5", *map(str, range(150))]
_TITLES = [
    None,
    "",
    " ",
    'a "b", c',
    "two\nlines",
    "back\\",
    "😀abc",
    "～abc",
    "Élan",
    "élan",
    "abc",
]
_TITLES += ["Night Train", "NIGHT  TRAIN", "Night Trains", "Night Rain", "Nihgt Train"]
_TITLES += ["天空之城", "天空之国", "天空之城2", "aaaa", "aaaaa", "aaab"]
_SCORES = [
    None,
    "",
    "  ",
    "\t",
    "NaN",
    "nan",
    "7,5",
    "7.5/10",
    "７.５",
    "inf",
    "1e999",
    "0x1p3",
    " 7.5\n",
    "7.5F",
]
_SCORES += [
    "75e-1",
    "-1",
    "0",
    "11",
    ".5",
    "6.",
    *[f"{tenths / 10}" for tenths in range(40, 100, 2)],
]
_GENRES = [
    None,
    "",
    " ",
    "/",
    "a/",
    "/b",
    "a//b",
    "a/a",
    "A|b",
    "Sci Fi，b",
    "a\u3000",
    "N/A",
    "Unknown",
    "a、b;c；d",
]
_GENRES += ["c:d", "a/b/c", "😀/～", "剧情/a"]
_DATES = [
    None,
    "",
    "1895",
    "12019",
    "1994",
    "1994-09-10",
    "10/09/1994",
    "1995.0",
    "2001-2004",
]
_DATES += ["２０２３", "2031", "1900"]
_VOTES = [
    None,
    "",
    "few",
    "0",
    "-5",
    "5",
    "1,234",
    "1234.0",
    "1.2万",
    str(2**63 - 1),
    str(2**63),
    "42",
]
_WORDS = [
    "the",
    "the",
    "The",
    "end.",
    "é",
    "e\u0301",
    "天",
    "😀",
    "～",
    "a\u200bb",
    "\ufeffmark",
    *"abcdefg",
]
_SPACES = [" ", " ", "  ", "\t", "\u3000", "\xa0", "\x85", "\u2028", "\x1c", "\x1f"]
_PATHS = [
    "/api/ping",
    "/api/count",
    "/api/count",
    "/api/count/",
    "/API/count",
    "/api/kv/",
    "/api/kv/a/b",
    "/",
]
_PATHS += ["/api/kv/Banner", "/api/kv/a b", "/api/kv/公告"]
_JSON_TYPES = [
    "application/json",
    " Application/JSON ; charset=utf-8",
    "application/merge-patch+json",
    "text/json",
]
_JSON_BODIES = [
    None,
    "",
    "[1]",
    "{}",
    '{"value":null}',
    '{"value":true}',
    '{"value":[1,2]}',
    '{"value":""}',
]
_JSON_BODIES += [
    '{"value":-1.5}',
    '{"value":"a\\n\\u4e2d"}',
    '{"m":{"value":0,"n":1}, "value": 7}',
    '{"value":"cu',
]
_FORM_TYPES = [
    "application/x-www-form-urlencoded",
    "application/X-WWW-form-urlencoded;a=b",
    "text/plain",
    None,
]
_FORM_BODIES = [None, "", "value=", "value", "old_value=1", "x=1&value=a+b%26&value=2"]
_FORM_BODIES += ["value=99%", "value=%E4%B8%AD=1"]
_HEADERS = [
    ["movie_id", "title", "rating", "genres", "year", "votes"],
    ["电影ID", " 片名 ", "评分（满分10）", "类型/题材", "Release-Date", "a, b"],
    ["", "name", "score", "Type", "type", "num"],
    ["x", "title", "stars", "y", "z", "w"],
    ["id", "label", "rate", "y", "z", "w"],
    ["()", "p", "q", "y", "z", "w"],
]
_CLOCK_CHANGE = datetime(2025, 3, 30, 2)


def generate_tables(seed):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "movies_raw": _random_movies(rng),
        "catalog_files": _random_files(rng),
        "movie_feed": _with_duplicates(
            rng, [_random_message(rng, message_id) for message_id in range(200)]
        ),
        "text_lines": [
            (line_id, _skewed_choice(rng, "big", "abcA"), _random_text(rng))
            for line_id in range(120)
        ],
        "documents": [
            (doc_id, rng.choice([None, _random_text(rng), "same text"]))
            for doc_id in range(60)
        ],
        "api_requests": _with_duplicates(
            rng, [_random_request(rng, request_id) for request_id in range(600)]
        ),
        "load_runs": [
            (
                run_id,
                f"http://{run_id % 2}.example.test/",
                10,
                rng.choice([1, 200]),
                5.0,
            )
            for run_id in range(6)
        ],
        "load_samples": _with_duplicates(
            rng, [_random_load_sample(rng, sample_id) for sample_id in range(1200)]
        ),
        "part": [
            (
                part_key,
                rng.choice(_TITLES),
                rng.choice(_GENRES),
                rng.choice([None, float("nan"), 1.5, 2e7, -3.0]),
            )
            for part_key in range(80)
        ],
    }


def skewed_files():
    """Generate small files plus one large file per format. The large JSON file has a title field only on its last line."""
    rng = random.Random(1)
    lines = [
        *(_random_json_object(rng, _HEADERS[4]) for _ in range(4000)),
        '{"title":"Late","rate":7}',
    ]
    large_files = [
        (-1, "huge.csv", _random_csv_file(rng, _HEADERS[1], 8000)),
        (-2, "huge.json", "\n".join(lines)),
    ]
    return large_files + _random_files(rng)


def write_table(path, table_name, rows):
    """Write tuples as a Parquet file with the schema of the named table."""
    schema = SCHEMAS[table_name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_all(output_dir, tables):
    """Write each table to `output_dir` as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _with_duplicates(rng, rows):
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(all_rows)
    return all_rows


def _random_text(rng):
    return "".join(
        rng.choice(_WORDS) + rng.choice(_SPACES) for _ in range(rng.randrange(8))
    )


def _random_fields(rng):
    title, score, date, votes = map(rng.choice, (_TITLES, _SCORES, _DATES, _VOTES))
    return [
        _skewed_choice(rng, "7", _IDS),
        title,
        score,
        _skewed_choice(rng, "剧情", _GENRES),
        date,
        votes,
    ]


def _random_timestamp(rng):
    return _CLOCK_CHANGE - timedelta(
        days=rng.choice([0, 1, 2, 9, 10, 20]), hours=rng.randrange(6)
    )


def _random_movies(rng):
    rows = [
        (
            *_random_fields(rng),
            rng.choice([None, _random_text(rng)]),
            None if rng.random() < 0.1 else _random_timestamp(rng),
        )
        for _ in range(500)
    ]
    rows += [("solo", "Solo", "5", "only once", "1950", "1", None, None), *rows[:20]]
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-50, 1000), len(rows)), rows)
    ]


def _random_json_object(rng, field_names):
    record = {
        name: value
        for name, value in zip(field_names, _random_fields(rng))
        if rng.random() < 0.95
    }
    if rng.random() < 0.3:
        record[field_names[2]] = rng.choice([7, 7.5, True, [8]])
    if rng.random() < 0.2:
        record = {"origin": {field_names[1]: "nested", "hops": [1, 2]}, **record}
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    return (
        rng.choice([text[:-2], text + "}", "[1]", "null", " ", "{}"])
        if rng.random() < 0.1
        else text
    )


def _random_message(rng, message_id):
    payload = _random_json_object(
        rng, ["id", "name", "score", "category", "release_date", "rating_num"]
    )
    return message_id, _random_timestamp(rng), None if rng.random() < 0.03 else payload


def _random_csv_file(rng, header, size):
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator="\r\n",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [
            header,
            *(
                [*_random_fields(rng), "extra"][: rng.choice([6, 6, 6, 0, 3, 7])]
                for _ in range(size)
            ),
        ]
    )
    return buffer.getvalue().replace("\r\n", rng.choice(["\n", "\r\n"]))


def _random_files(rng):
    files = [("empty.csv", ""), ("empty.json", "\n"), ("mark", "\ufeff")]
    for _ in range(60):
        header, size = rng.choice(_HEADERS), rng.choice([0, 1, 5, 12])
        if rng.random() < 0.5:
            path = rng.choice(["a.csv", "a.json.csv", "json"])
            content = _random_csv_file(rng, header, size)
        else:
            lines = [
                _random_json_object(rng, header) + rng.choice(["\n", "\r\n", "\n\n"])
                for _ in range(size)
            ]
            path = rng.choice(["a.JSON", "a.json/chunk-0"])
            content = "".join(lines)
        files.append(
            (
                path,
                rng.choice(["", "\ufeff"])
                + rng.choice([content, content.rstrip("\r\n")]),
            )
        )
    return [(file_id, *file) for file_id, file in enumerate([*files, files[-1]])]


def _random_request(rng, request_id):
    event_time = _CLOCK_CHANGE + timedelta(
        minutes=5 * rng.randrange(-150, 150), microseconds=rng.choice([0, 0, 1, -1])
    )
    logged_at = event_time + timedelta(seconds=rng.choice([0, 60, 60.000001, 9000]))
    content_types, bodies = rng.choice(
        [(_JSON_TYPES, _JSON_BODIES), (_FORM_TYPES, _FORM_BODIES)]
    )
    return (
        request_id,
        event_time,
        logged_at,
        rng.choice([None, "pod-a", "pod-b", "pod-B"]),
        _skewed_choice(
            rng, "192.0.2.1", [None, "", "2001:db8::1", "2001:DB8::1", "192.0.2.2"]
        ),
        rng.choice(["GET", "GET", "POST", "POST", "get", "PUT"]),
        _skewed_choice(rng, "/api/kv/banner", _PATHS),
        rng.choice(content_types),
        rng.choice(bodies),
    )


def _random_load_sample(rng, sample_id):
    sent_at = _CLOCK_CHANGE + timedelta(milliseconds=250 * rng.randrange(-40, 40))
    finished_at = sent_at + timedelta(
        milliseconds=rng.choice([0, -250, 0.001, 250, 500, 1234.567, 3_600_000])
    )
    run_id = (
        1 if sample_id < 1000 else 4 if sample_id == 1000 else rng.choice([2, 3, 99])
    )
    return (
        sample_id,
        run_id,
        sent_at,
        finished_at,
        rng.choice([None, 199, 200, 200, 499, 500]),
        None,
    )
