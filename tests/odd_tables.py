"""A small dataset of edge-case rows. All test data, including the malformed lines, is synthetic."""

import json
import random
from datetime import timedelta

from tests.helpers import NOON, post

TEXTS = [
    "RT @Bob: I LOVE #Spark https://example.com/x",
    "spark: not good, never very good, never bad",
    "spark is very very good #a#b ##c x#d #Spark #spark",
    "SPARK awful www.example.org plot =p =pp xp x=3 =-3 ... --",
    "spark café 😀 wait‚Ä¶what 漢字 a@b.c see:http://a.example",
    "spark free money offers, risk-free investments\r\nclicked",
    "spark good bad",
    "sparkle only",
    "spark 𝒜#no \x00\x1f\x7f _ a-b-.c",
    "spark " + "good-" * 4000 + " fun " * 2000,
    "",
]


def _build_feed_line_rows():
    original_post = {"id": 77, "truncated": False, "text": "spark great fun"}
    lines = [
        post(
            text,
            id=2**60 + i,
            timestamp_ms=1709640000000 - i * 600_000,
            user={"id": i % 3},
            lon=i / 5,
            lat=-20,
        )
        for i, text in enumerate(TEXTS)
    ]
    lines += lines[:2] + [
        post("spark bad", id=2**60),
        post("spark good"),
        post("spark good"),
    ]
    lines += [
        post("decoy", id=i, retweeted_status=original_post, lon=180, lat=90)
        for i in range(3)
    ]
    lines += [
        post(
            "decoy",
            retweeted_status={
                "truncated": True,
                "extended_tweet": {"full_text": "big data dull"},
            },
        ),
        post(
            "decoy",
            truncated=True,
            extended_tweet={"full_text": "data is big"},
            lon=-180,
            lat=90,
        ),
        post(
            "spark",
            id="5",
            user=[1],
            lon="1.5",
            lat=True,
            timestamp_ms=1.5,
            retweeted_status="x",
        ),
        post("spark", lang="EN", lon=500, lat=0),
        post("spark", lang=7),
        post(5),
        post("decoy", truncated=True),
        post("decoy", truncated=None),
        post("decoy", truncated="false"),
        post("decoy", retweeted_status={}),
        post("spark") + " trailing",
        post("spark") * 2,
        f"[{post('spark')}]",
        post("spark")[:-2],
        json.dumps({"limit": {"track": 1}}),
        *(None, "", " ", "null", "420", "{}"),
    ]
    keywords = ["spark", "#Spark, big data,,", "!!"]
    rows = [
        (keyword, NOON + timedelta(hours=5 * (i % 17)), line)
        for keyword in keywords
        for i, line in enumerate(lines)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, -5)]


def _build_mail_file_rows():
    rng = random.Random(0)
    words = [
        f"w{i}" for i in range(300)
    ] + "free money offer click pension visit chance".split() * 8
    texts = [
        None,
        "",
        " \r\n",
        "the and of",
        "The",
        "call out",
        "free",
        "free free free",
        "Free!",
        *TEXTS,
    ]
    for _ in range(4):
        tokens = rng.choices(words, k=30)
        for _ in range(9):
            texts.append(" ".join(tokens))
            tokens[rng.randrange(30)] = rng.choice(words)
    texts += [texts[-1]] * 12 + [texts[-2]] * 3
    for prefix, body in zip(
        "ab",
        [texts[-1], "claim this parcel before monday noon please dear valued customer"],
    ):
        texts += [
            " ".join([body, *(f"{prefix}{i}x{j}" for j in range(i * i // 8 + 1))])
            for i in range(14)
        ]
    rng.shuffle(texts)
    return [(2**40 - 7 * i, i % 4 if i else 9, text) for i, text in enumerate(texts)]


def edge_case_tables():
    """Return the edge-case rows for each table, keyed by table name."""
    labels = [
        "positive",
        "negative",
        "neutral",
        "irrelevant",
        None,
        "",
        "Positive",
        " neutral",
    ]
    labeled_rows = [
        (i // 2 - 9, text, labels[i % 8], [None, "a", "A"][i % 3])
        for i, text in enumerate([*TEXTS, None, "bad"] * 4)
    ]
    polarized_rows = [
        (7, "Splendid, splendid... 😀", "positive", "a"),
        (8, "dreary", "negative", "a"),
    ]
    reviews = [
        ("good fun", "positive"),
        ("good plot", "positive"),
        (None, "positive"),
        ("Love, love...", "positive"),
    ]
    reviews += [
        ("bad plot", "negative"),
        ("bad dull", "negative"),
        ("", "negative"),
        ("awful seeurl", "negative"),
    ]
    label_lines = [
        "Positive",
        "Negative\nNegative\n",
        None,
        "",
        "Positive\r",
        "é\n😀\n￮",
        *"abcdefghijkl",
        "l\nl\nl",
    ]
    return {
        "feed_lines": _build_feed_line_rows(),
        "label_lines": [
            (NOON + timedelta(seconds=i * i * 7 % 40_000), "ab"[i % 2], line)
            for i, line in enumerate(label_lines * 5)
        ],
        "labeled_posts": labeled_rows + labeled_rows[:3] + polarized_rows * 12,
        "corpus_files": [
            (
                1,
                '1,great,positive,t\r\n\r\n"2","a, ""b""\r\nc\\",neutral,,extra\r3,short,neutral\n4,x,,t\n',
            ),
            (
                2,
                'id,text,label,topic\n5,say "bad",negative,t\n"6"x,"a"b"c,irrelevant,""\n',
            ),
            (4, ',,neutral,\n7,good,positive,"open\nend'),
            (3, ""),
        ],
        "training_reviews": [
            (i, *review)
            for i, review in enumerate(
                [*reviews, ("good", "Negative"), ("bad", None)], -3
            )
        ],
        "mail_files": _build_mail_file_rows(),
        "map_points": [
            (1, 1, 0, 0),
            (2, 1, 6, 8),
            (3, 1, 6, 8),
            (4, 2, 16, 9),
            (5, 2, None, 1),
            (-6, 2, -(2**31), 2**31 - 1),
        ],
        "embeddings": [],
        "polarity_lexicon": [
            *(
                (term, polarity, 1.0, False)
                for term, polarity in [
                    ("great", 1.0),
                    ("good", 0.75),
                    ("bad", -0.75),
                    ("awful", -1.0),
                ]
            ),
            ("very", 0.25, 1.5, True),
        ],
        "stop_words": [(word,) for word in "the and of i is not no don't the".split()],
        "spam_dictionary": [
            ("Free money",),
            ("",),
            ("click OFFERS, call",),
            ("Free money",),
        ],
        "watchlist": list(
            enumerate(
                [
                    "spark",
                    "spark",
                    "spark,SPARK,good spark",
                    "data big",
                    "café",
                    None,
                    "",
                    ", #",
                ]
            )
        ),
    }
