"""A small edge-case dataset for tests. All rows, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", tz="UTC")
POST_FIELDS = [
    ("post_id", pa.int64()),
    ("handle", pa.string()),
    ("text", pa.string()),
    ("time", pa.string()),
    ("is_retweet", pa.string()),
    ("retweet_count", pa.int32()),
    ("favorite_count", pa.int32()),
]
TABLE_FIELDS = {
    "posts": POST_FIELDS,
    "post_feed": [("fetch_id", pa.int64()), ("fetched_at", TIMESTAMP), *POST_FIELDS],
    "post_exports": [
        ("file_id", pa.int64()),
        ("exported_at", TIMESTAMP),
        ("content", pa.string()),
    ],
    "reviews": [
        ("review_id", pa.int64()),
        ("product_id", pa.int64()),
        ("reviewer_id", pa.int64()),
        ("rating", pa.float64()),
        ("review", pa.string()),
        ("reviewed_at", TIMESTAMP),
    ],
    "product_feedback": [
        ("feedback_id", pa.int64()),
        ("product_id", pa.int64()),
        ("feedback", pa.string()),
        ("submitted_at", TIMESTAMP),
    ],
    "search_texts": [("search_id", pa.int64()), ("text", pa.string())],
    "stop_words": [("word", pa.string())],
}

HEADER = ",".join(name for name, _ in POST_FIELDS)
STOP_WORDS = (
    "the",
    "and",
    "of",
    "not",
    "it",
    "don't",
    "VERY",
    "back\\slash",
    "${user}",
)
INT_MAX = 2**31 - 1
START = datetime(2024, 10, 1, tzinfo=UTC)
SLOGAN = "Build new roads, fund the schools!"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "?!...",
    ". ,",
    "the AND of",
    "  leading and  doubled   spaces  ",
    "line\r\nbreak\ttab\x0bvertical\x0cfeed",
    "no break and em space stay whole",
    "CAFÉ café Straße ДОРОГИ 好用 👍 ﬁn ￿ \U0001f68c",
    'she said "never, ever" back\\slash don\'t ${user} very days...never',
    "echo echo echo echo echo echo",
    "echo",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "2024-02-30T10:00:00",
    "2024-01-01 10:00:00",
    "2024-1-1T1:00:00",
    "2024-01-01T24:00:00",
    "2024-01-01T10:00:00\n",
    "0000-00-00T00:00:00",
    "2023-12-31T23:59:59",
    "2024-03-10T02:30:00",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of table ``name``."""
    schema = pa.schema(TABLE_FIELDS[name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_FIELDS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every edge-case table, keyed by table name."""
    archive = posts()
    searches = [
        *EDGE_CASE_TEXTS,
        SLOGAN,
        "roads",
        "roads",
        "word1 word2 unheard",
        "unheard",
    ]
    return {
        "posts": archive,
        "post_feed": post_feed(archive),
        "post_exports": post_exports(archive),
        "reviews": reviews(),
        "product_feedback": [(r[0], r[1], r[4], r[5]) for r in reviews(seed=5)],
        "search_texts": list(enumerate(searches)),
        "stop_words": [(word,) for word in STOP_WORDS],
    }


def random_sentence(rng: random.Random, length: int, vocabulary: int = 150) -> str:
    """Generate a sentence with a heavily skewed word frequency distribution."""
    return " ".join(f"word{int(vocabulary ** rng.random())}" for _ in range(length))


def posts() -> list[tuple]:
    """Generate skewed posts that include a chain of near-duplicate texts.

    One author and one slogan each account for about a third of the rows.
    """
    rng = random.Random(1)
    handles = ["big"] * 4 + [
        "Big",
        "big ",
        "o'quote\"",
        "",
        "éa",
        "\U0001f68c",
        "￿",
        None,
    ]
    texts = [*EDGE_CASE_TEXTS * 3, *[SLOGAN] * 90]
    texts += [random_sentence(rng, rng.randint(1, 14)) for _ in range(80)]
    texts += [f"{text} {random_sentence(rng, 1)}" for text in texts[-25:]]
    texts += [
        " ".join(f"link{i}" for i in range(start, start + 8)) for start in range(30)
    ]
    long_text = random_sentence(rng, 3000, vocabulary=5000)
    handle_text_pairs = [(rng.choice(handles), text) for text in texts]
    handle_text_pairs += [("big", long_text), ("Big", long_text + " more")]
    handle_text_pairs += [
        ("single", "only post here"),
        *[("parrot", "same words always")] * 3,
    ]
    handle_text_pairs += [("wordless", "the"), ("wordless", ""), ("silent", None)]

    def make_row(post_id: int, handle: str | None, text: str | None) -> tuple:
        posted_at = datetime(2024, 1, 1) + timedelta(hours=12 * rng.randrange(70))
        time = (
            rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.2 else posted_at.isoformat()
        )
        is_retweet = rng.choice(["False"] * 8 + ["True", "false", "0", "", None])
        counts = [rng.choice([0, 0, 1, 2, 3, 50, -1, INT_MAX, None]) for _ in range(2)]
        if handle == "parrot":
            is_retweet, counts = "False", [0, 0]
        return (post_id, handle, text, time, is_retweet, *counts)

    ids = [
        2**63 - 1,
        -(2**63),
        *rng.sample(range(-500, 500), len(handle_text_pairs) - 2),
    ]
    rng.shuffle(ids)
    return [make_row(post_id, *post) for post_id, post in zip(ids, handle_text_pairs)]


def post_feed(archive: list[tuple]) -> list[tuple]:
    """Generate updates with timestamp ties, late data, null text, author changes and duplicates."""
    rng = random.Random(2)
    current_posts = [list(post) for post in rng.sample(archive, 40)]
    current_posts += [
        [1000 + i, *post[1:]] for i, post in enumerate(rng.sample(archive, 50))
    ]
    current_posts.append([2000, "newcomer", "unheard words only", None, "False", 1, 1])
    rows = []
    for fetch_id in rng.sample(range(10_000), 300):
        post = current_posts[0] if rng.random() < 0.3 else rng.choice(current_posts)
        for column, update_probability in (
            (1, 0.1),
            (2, 0.2),
            (4, 0.1),
            (5, 0.7),
            (6, 0.7),
        ):
            if rng.random() < update_probability:
                post[column] = rng.choice(archive)[column]
        rows.append((fetch_id, START + timedelta(hours=3 * rng.randrange(20)), *post))
    return rows + rng.sample(rows, 30)


def post_exports(archive: list[tuple]) -> list[tuple]:
    """Generate CSV exports covering LF and CRLF, header-only and empty files, and bad records."""

    def to_csv(records: list[tuple], line_end: str) -> str:
        buffer = io.StringIO()
        records_without_cr = [
            record for record in records if "\r" not in (record[2] or "")
        ]
        csv.writer(buffer, lineterminator=line_end).writerows(
            [HEADER.split(","), *records_without_cr]
        )
        return buffer.getvalue()

    records = [
        '+7,"quoted"," two\n\nlines ""here"" \\",,False,-0,007',
        '8,"","",,,,',
        "8,same id,other values,,,,",
        "9,too,few",
        "10,too,many,,False,1,2,web",
        "11,one,comma too many,,False,1,2,",
        ",no id,x,,False,1,2",
        "9223372036854775808,wide id,x,,False,1,2",
        *(
            f"12,bad count,x,,False,1,{n}"
            for n in ("1.2K", "12.0", "4294967296", " 5", "1e3", "٣")
        ),
        "#13,not a comment,x,,False,1,2",
        " ",
        ",,,,,,",
    ]
    contents = [
        to_csv(archive[:150], "\n"),
        to_csv(archive[140:], "\r\n") + "\r\n",
        "\n\n".join([HEADER, *records]),
        "\r\n".join([HEADER, *records]),
        HEADER,
        HEADER + "\n",
        HEADER + "\n",
        "",
    ]
    return [
        (file_id, START, content) for file_id, content in enumerate(contents, start=-1)
    ]


def reviews(seed: int = 3) -> list[tuple]:
    """Generate reviews with out-of-range and NaN ratings, boilerplate text and near duplicates.

    One row is heavily duplicated.
    """
    rng = random.Random(seed)
    ratings = [5.0] * 5 + [4.0, 4.0, 3.5, 3.0, 2.0, 1.0, 1.0, 0.0, 10.0, math.nan, None]
    rows = []
    for review_id in range(220):
        rating = rng.choice(ratings)
        sentiment_phrase = (
            "Great sound quality!"
            if (rating or 0) >= 4
            else "Not worth the money spent."
        )
        text = f"{random_sentence(rng, rng.randint(0, 25))} {sentiment_phrase}"
        if review_id < 2 * len(EDGE_CASE_TEXTS):
            text = EDGE_CASE_TEXTS[review_id // 2]
        elif review_id % 8 == 0:
            text = rows[-1][4] + rng.choice(["", " indeed"])
        reviewed_at = rng.choice(
            [None, *[START - timedelta(hours=7 * rng.randrange(12))] * 9]
        )
        product_id = rng.choice([1, 1, 1, 2, 3, None, 100 + review_id])
        rows.append(
            (
                review_id,
                product_id,
                rng.choice([None, 1, 2, 3]),
                rating,
                text,
                reviewed_at,
            )
        )
    return rows + rng.sample(rows, 20) + [rows[50]] * 100
