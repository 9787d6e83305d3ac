"""Generate a small dataset of edge cases for the tests. All values are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachwise.schema import (
    BASE_POSTS_SCHEMA,
    POST_FEED_SCHEMA,
    POST_LINES_SCHEMA,
    POSTS_SCHEMA,
    SLOPE_COLUMNS,
    WEIGHTS_SCHEMA,
)
from reachwise.sources.lines import FIELD_ORDER

CAPTIONS = (
    "",
    " padded ",
    'say "hi", \\ and \\" #Quote #quote',
    "two\r\nlines\rand\nmore #a_b#C9 ## #é #Kelvin",
    "\\N",
    "#tag café café \U0001f525",
    "long " * 12_000 + "#last",
)
INTERESTS = ("", ",", "Chess, chess ,CHESS", " CRÊPES,,jazz", "jazz,\tjazz", "crêpes")


def write_table(
    folder: Path, name: str, schema: StructType, rows: list[dict], files: int = 1
):
    """Write dict rows as a Parquet table split across the given number of files."""
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True)
    for index in range(files):
        part = pa.Table.from_pylist(rows[index::files], to_arrow_schema(schema))
        pq.write_table(part, path / f"part-{index}.parquet")


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    train = _make_training_posts(rng)
    test = _make_held_out_posts(rng, "test")
    write_table(folder, "train_posts", POSTS_SCHEMA, train, files=3)
    write_table(folder, "test_posts", POSTS_SCHEMA, test, files=3)
    write_table(
        folder, "base_posts", BASE_POSTS_SCHEMA, _make_base_posts(rng, train), files=2
    )
    write_table(
        folder, "post_lines", POST_LINES_SCHEMA, _make_post_lines(rng, train), files=2
    )
    write_table(
        folder,
        "post_feed",
        POST_FEED_SCHEMA,
        _make_feed(rng, train[::4] + test),
        files=3,
    )
    write_table(folder, "saved_weights", WEIGHTS_SCHEMA, _weights())
    newer_columns = (*SLOPE_COLUMNS, "intercept", "model_type", "target_col")
    legacy_fields = [
        field for field in WEIGHTS_SCHEMA if field.name not in newer_columns
    ]
    write_table(folder, "legacy_weights", StructType(legacy_fields), _weights()[:3])


def _posts(
    rng, prefix, n_posts, platform, post_type, dirt=0.0, **overrides
) -> list[dict]:
    posts = []
    for index in range(n_posts):
        likes, comments, shares = (
            int(rng.lognormvariate(mu, 1.2)) + 1 for mu in (5, 3, 2.5)
        )
        reach = int(
            (3 * likes + 9 * comments + 20 * shares) * rng.lognormvariate(0, 0.4)
        )
        post = {
            "post_id": f"{prefix}-{platform}-{post_type}-{index}",
            "platform": platform,
            "post_type": post_type,
            "post_content": rng.choices(CAPTIONS, [20] * 6 + [1])[0],
            "post_timestamp": datetime(2023, 1, 1)
            + timedelta(seconds=rng.uniform(0, 2.3e7)),
            "likes": likes,
            "comments": comments,
            "shares": shares,
            "impressions": 2 * reach + index,
            "reach": reach,
            "engagement_rate_reported": rng.choice(
                [float("nan"), -0.5, rng.random() * 9]
            ),
            "audience_age": rng.randint(18, 70),
            "audience_gender": rng.choice(["Female", "Male", "None", ""]),
            "audience_location": rng.choice(["São Velquim", "Tremora, Republic of"]),
            "audience_interests": rng.choice(INTERESTS),
            "campaign_id": rng.choice(["", "None", "spring", None]),
            "sentiment": rng.choice(
                ["Positive", "positive", "a.b `c`", "\U0001f525", "～"]
            ),
            "influencer_id": rng.choice(["", "None", "ada", "ada", "bo", None]),
        }
        for name in POSTS_SCHEMA.names[3:]:
            if rng.random() < dirt:
                post[name] = (
                    rng.choice([None, -1]) if isinstance(post[name], int) else None
                )
        posts.append(
            post
            | {k: v(post, index) if callable(v) else v for k, v in overrides.items()}
        )
    return posts


def _make_degenerate_segments(rng, prefix) -> list[dict]:
    def cycle(*values):
        return lambda _, index: values[index % len(values)]

    return [
        *_posts(rng, prefix, 14, "Flat", "Reach", reach=777),
        *_posts(rng, prefix, 13, "Flat", "Counts", likes=30, comments=3, shares=7),
        *_posts(rng, prefix, 10, "Twitter", "Poll", shares=2),
        *_posts(rng, prefix, 9, "LinkedIn", "Poll", shares=2),
        *_posts(rng, prefix, 1, "Facebook", "Poll"),
        *_posts(
            rng,
            prefix,
            12,
            "Few",
            "Two",
            likes=cycle(5, 90),
            comments=cycle(9, 2),
            shares=4,
        ),
        *_posts(
            rng,
            prefix,
            15,
            "Few",
            "Three",
            likes=cycle(5, 90, 700),
            comments=cycle(9, 2, 31),
            shares=cycle(3, 40, 11),
        ),
    ]


def _make_training_posts(rng) -> list[dict]:
    posts = [
        *_posts(rng, "train", 150, "Instagram", "Image", dirt=0.05),
        *_posts(
            rng,
            "train",
            61,
            "Twitter",
            "Link",
            reach=lambda p, _: round(p["reach"], -3),
        ),
        *_posts(rng, "train", 25, "Twitter ", "Link", dirt=0.05),
        *_posts(rng, "train", 25, "instagram", "Video", dirt=0.05),
        *_posts(rng, "train", 20, None, "Video", dirt=0.05),
        *_posts(rng, "named", 20, "None", "Video", dirt=0.05),
        *_posts(rng, "train", 30, "", None, dirt=0.05),
        *_posts(rng, "train", 4, "Hidden", "Image", reach=-1),
        *_posts(
            rng,
            "huge",
            1,
            "Instagram",
            "Image",
            likes=2**62,
            comments=2**62,
            reach=2**63 - 1,
        ),
        *_make_degenerate_segments(rng, "train"),
    ]
    return posts + [posts[0]] * 200 + posts[5:15]


def _make_held_out_posts(rng, prefix) -> list[dict]:
    posts = [
        *_posts(rng, prefix, 80, "Instagram", "Image", dirt=0.05),
        *_posts(rng, prefix, 40, "Twitter", "Link", dirt=0.05),
        *_posts(rng, prefix, 20, None, "Video", dirt=0.05),
        *_posts(rng, prefix, 2, "Unseen", "Story", sentiment="Mixed"),
        *_posts(rng, "low", 2, "Instagram", "Image", likes=0, shares=0),
        *_posts(rng, "high", 2, "Twitter", "Link", shares=10**9, impressions=2**40),
        *_make_degenerate_segments(rng, prefix),
    ]
    return posts + posts[:3] + [posts[-1]] * 2


def _make_base_posts(rng, posts) -> list[dict]:
    timestamps = (
        None,
        "",
        "2023-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2023-03-12 02:30:00",
        "2023-03-12 24:00:00",
        " 2023-03-12 01:00:00",
        "2023-03-12 01:00:00\n",
        "2023-3-12 1:00:00",
        "2023-03-12T01:00:00",
        "2025-01-04 23:00:00",
    )
    return [post | {"post_timestamp": rng.choice(timestamps)} for post in posts] + [
        {}
    ] * 3


def _make_post_lines(rng, posts) -> list[dict]:
    def to_csv_line(post, quoting=csv.QUOTE_MINIMAL, **overrides):
        timestamp = post["post_timestamp"]
        rate = post["engagement_rate_reported"]
        formatted_fields = {
            "post_timestamp": timestamp and f"{timestamp:%Y-%m-%d %H:%M:%S}",
            "engagement_rate_reported": rate and f"{rate:.2f}".replace("nan", "NaN"),
        }
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(
            (post | formatted_fields | overrides)[n] for n in FIELD_ORDER
        )
        return buffer.getvalue().removesuffix("\r\n")

    valid_post = posts[150] | {"post_content": "plain"}
    # Deliberately corrupted lines.
    malformed_lines = [
        to_csv_line(valid_post) + ",",
        to_csv_line(valid_post)[:40],
        to_csv_line(valid_post).replace("plain", 'stray"quote'),
        to_csv_line(valid_post).replace("plain", '"unclosed'),
        to_csv_line(valid_post).replace("plain", '"closed"early'),
        to_csv_line(valid_post) + '"',
        " ",
        to_csv_line(valid_post, csv.QUOTE_ALL, post_id="", likes="many"),
        to_csv_line(valid_post, post_timestamp="2023-02-30 00:00:00", likes="many"),
        *(
            to_csv_line(valid_post, reach=value)
            for value in ["1.2K", "1,204", "+5", " 5", "NaN", "٥", 2**63]
        ),
        *(
            to_csv_line(valid_post, engagement_rate_reported=value)
            for value in ["4.1%", "1e3", ".5", "5.", "nan"]
        ),
    ]
    lines = [
        *(to_csv_line(post) for post in posts[:150]),
        *(to_csv_line(post, csv.QUOTE_ALL) for post in posts[:20]),
        to_csv_line(valid_post, reach=-(2**63), likes="007", post_content='"' * 20_000),
        *malformed_lines,
        malformed_lines[0],
        None,
        "",
        "Platform,Post ID,Post Type",
    ]
    datasets = ["train", "train", "test", "../other"]
    return [
        {
            "line_id": line_id,
            "dataset": rng.choice(datasets),
            "file_name": "a.csv",
            "csv_text": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _make_feed(rng, posts) -> list[dict]:
    timestamps = [
        None,
        *(datetime(2024, 3, day, hour) for day in (9, 10) for hour in (0, 2, 23)),
    ]
    deliveries = []
    for post in posts:
        for _ in range(rng.randint(1, 4)):
            timestamp_fields = {
                "received_at": datetime(2024, 4, 1),
                "measured_at": rng.choice(timestamps),
            }
            delivery = post | timestamp_fields
            if post["platform"] == "Instagram":
                delivery["reach"] = rng.choice(
                    [None, -1, *rng.sample(range(100, 9000), 8)]
                )
                delivery["post_type"] = rng.choice(["Image", "Image", "Reel"])
            deliveries.append(delivery)
    rng.shuffle(deliveries)
    deliveries = [
        row | {"delivery_id": delivery_id} for delivery_id, row in enumerate(deliveries)
    ]
    return deliveries + rng.sample(deliveries, 40)


def _weights() -> list[dict]:
    rows = [
        ("Instagram", "Image", 0.4, 0.4, 0.2, 2.0, 0.9, -0.2, 2.6),
        ("Twitter", "Link", 0.2, 0.4, 0.4, 1.1, 0.7, 1.3, 9.0),
        ("None", "Video", 0.1, 0.2, 0.7, 1.5, 1.2, 1.0, 1.4),
        ("Flat", "Counts", 0.5, 0.3, 0.2, 1.5, 1.2, 1.0, 1.4),
        ("Flat", "Reach", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 6.0),
        ("", ' Retired, "old" ', 0.5, 0.3, 0.2, 1.0, 1.0, 1.0, 1.0),
    ]
    return [
        dict(zip(WEIGHTS_SCHEMA.names, (*row, 0.6, 50, "linear", "reach_log")))
        for row in rows
    ]
