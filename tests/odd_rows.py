"""Small input tables of edge-case rows. All posts, names and malformed payloads are synthetic."""

import json
import random
from datetime import timedelta
from itertools import accumulate
from pathlib import Path

from tests.building import write_inputs, at, book, post

_COMMON_WORDS = "jane letter garden tofu burger shake good bad fine love not no never without the a rt".split()
_EDGE_CASE_TOKENS = [
    *"It's don’t 3.5 1,000 4th 2020 CAFÉ cafe\u0301 _very_ u.s.a. plant-based &amp; https://t.co/Ab1".split(),
    *'🌱 σαλάτα 豆腐 ｚ 𝐚𝐛 -- "quoted" back\\slash a,b'.split(),
    "\t",
]
_HASHTAGS = "#plantbased #PlantBased #vegetarian #protein #proteins #protein_bar #protein-rich #gym #été".split()
_AUTHORS = ["bot", "bot", "bot", "ann", "Ann", "bo", "cy", "di", "", " spaced ", None]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    nan = float("nan")
    return write_inputs(
        data_dir,
        posts=_generate_posts(rng),
        status_feed=_generate_status_feed(rng),
        book_lines=_generate_book_lines(rng),
        book_files=[
            (1, "dense", at("2020-01-02"), "\ufeffNew\r\nedition\r\rgood\n"),
            (9, "dense", at("2020-01-01"), "older edition"),
            (2, "tied", at("2020-01-01"), "loses"),
            (
                3,
                "tied",
                at("2020-01-01"),
                "\ufeff\ufeffwins\u2028still\x0bone line\n\n",
            ),
            (4, "tied", at("2021-01-01"), "\ufeff"),
            (5, None, at("2020-01-01"), "no title"),
            (6, "hollow", at("2020-01-01"), None),
            (7, "one line", at("2020-01-01"), "\n"),
        ],
        documents=[
            *enumerate(
                [
                    None,
                    "",
                    "?!",
                    "same text",
                    "same text",
                    *(_generate_text(rng, 40) for _ in range(20)),
                ]
            )
        ],
        car_specs=[
            {"car_id": car_id, "gear": gear, "hp": hp, "disp": disp}
            for car_id, (gear, hp, disp) in enumerate(
                [
                    (3, 100, nan),
                    (3, nan, 2),
                    (4, 100, None),
                    (None, 100, 1),
                    (nan, None, 3),
                    (5, None, 1),
                    (6, nan, 1),
                ]
            )
        ],
        stop_words=[
            ("the", "x"),
            ("the", "y"),
            ("not", None),
            ("no", "x"),
            (None, "x"),
            ("", "x"),
            ("Tofu", "x"),
        ],
        afinn=[
            ("good", 3),
            ("bad", -3),
            ("fine", 0),
            ("no", -1),
            ("love", 3),
            ("café", 1),
            ("Burger", 5),
        ],
        bing=[
            *[("good", "positive"), ("bad", "negative"), ("bad", "negative")],
            *[("fine", "positive"), ("fine", "negative"), ("love", "odd")],
        ],
        nrc=[
            *[("good", label) for label in ("positive", "joy", "surprise") * 2],
            *[("fine", label) for label in ("positive", "negative")],
            *[
                ("bad", "negative"),
                ("love", "odd"),
                ("shake", "fear"),
                ("never used", "surprise"),
            ],
        ],
        lexicon_files=[
            (lexicon, line_number, line)
            for lexicon in ("afinn", "bing", "nrc", "AFINN")
            for line_number, line in enumerate(
                [
                    "word,value",
                    None,
                    "",
                    "a,1",
                    " A , -0 ",
                    "a,6",
                    "b,+1",
                    "c,2\n",
                    "d,\t3",
                    ",joy",
                    "e,joy",
                    "e,joy,",
                ]
                + ["f,POSITIVE", "f,positive", "f,negative", "g", "two words,-5"],
                start=1,
            )
        ],
    )


def _generate_text(
    rng: random.Random, max_words: int, vocabulary: list[str] = _COMMON_WORDS
) -> str:
    num_words = rng.randint(0, max_words)
    return " ".join(
        rng.choice(vocabulary if rng.random() < 0.9 else _EDGE_CASE_TOKENS)
        for _ in range(num_words)
    )


def _generate_text_with_hashtags(rng: random.Random) -> str:
    return rng.choice([" ", "\n", "\r\n", "\r"]).join(
        [_generate_text(rng, 9), *rng.sample(_HASHTAGS, 2), ""]
    )


def _generate_posts(rng: random.Random) -> list[dict]:
    timestamps = [
        "2014-12-31T23:59:59",
        "2015-01-01",
        "2015-01-07T23:00",
        "2015-01-08",
        "2015-01-31T23:30",
        "2019-07-01",
    ]
    posts = [
        post(
            post_id,
            _generate_text_with_hashtags(rng),
            rng.choice(timestamps),
            screen_name=rng.choice(_AUTHORS),
        )
        | {"is_retweet": rng.random() < 0.2, "retweet_count": rng.choice([None, 5])}
        for post_id in range(200)
    ]
    distinct_words = " ".join(f"w{i}" for i in range(150))
    posts += [
        post(200 + i, f"#protein {distinct_words}", screen_name="bot")
        for i in range(10)
    ]
    posts += [
        post(300, None, screen_name="silent"),
        post(301, "", screen_name="silent"),
        post(302, "🌱"),
    ]
    posts += [
        post(303, "tofu shake unheard", screen_name="new"),
        post(304, "#vegetarian " + "a0" * 25000),
    ]
    parent_ids = {
        400: "gone",
        **{post_id: post_id - 1 for post_id in range(401, 412)},
        412: 400,
    }
    parent_ids |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 503}
    posts += [
        post(post_id, _generate_text(rng, 4), reply_to_sid=str(parent_id))
        for post_id, parent_id in parent_ids.items()
    ]
    return posts + [posts[1]] * 100 + posts[::9]


def _generate_status_feed(rng: random.Random) -> list[tuple]:
    def make_payload(**overrides: object) -> str:
        defaults = {
            "id_str": str(rng.randrange(150, 260)),
            "created_at": "Mon Feb 10 12:00:00 +0000 2020",
        }
        return json.dumps(
            {**defaults, "text": _generate_text_with_hashtags(rng), **overrides},
            ensure_ascii=rng.random() < 0.5,
        )

    payloads = [
        make_payload(retweet_count=count, user={"screen_name": "ann"})
        for count in range(120)
    ]
    payloads += [
        make_payload(favorite_count=count)
        for count in ("100+", "7", 1.5, 2.0, None, True, -1, 10**30, [1])
    ]
    payloads += [
        make_payload(retweeted_status=value, user=None)
        for value in (None, {}, {"user": {"screen_name": "bo"}})
    ]
    payloads += [
        make_payload(coordinates={"coordinates": value})
        for value in ([1.5, -2], [3], [], None)
    ]
    payloads += [
        make_payload(id_str=value)
        for value in ("007", "", "5.1E+17", "12\n", "١٢", None)
    ]
    payloads += [
        make_payload(created_at=value)
        for value in (
            "Sun Feb 10 12:00:00 -0330 2020",
            "Sun Feb 30 10:00:00 +0000 2020",
            "yesterday",
            "",
            None,
        )
    ]
    payloads += [
        None,
        "",
        "[]",
        "null",
        "<html>busy</html>",
        f"[{make_payload()}]",
        f" {make_payload(text=None)}\n",
    ]
    payloads += [
        make_payload()[:-1],
        make_payload() + "x",
        make_payload() + make_payload(),
        make_payload(text="x").replace('"', "'"),
    ]
    timestamps = [at("2020-02-10") + timedelta(days=offset) for offset in (-1, 0, 1)]
    return [
        (3 * i, rng.choice(timestamps), payload) for i, payload in enumerate(payloads)
    ]


def _generate_book_lines(rng: random.Random) -> list[tuple]:
    def generate_lines(num_lines: int) -> list[str | None]:
        edge_case_lines = [
            None,
            "",
            "  ",
            "* * *",
            "Chapter I",
            "CHAPTER 2.",
            "chapter closes",
            "Chapter One",
            " Chapter 3",
        ]
        section_vocabularies = [
            rng.sample(_COMMON_WORDS, 9) + ["tofu"] for _ in range(num_lines // 80 + 1)
        ]
        return [
            (
                rng.choice(edge_case_lines)
                if rng.random() < 0.2
                else _generate_text(rng, 7, section_vocabularies[line_number // 80])
            )
            for line_number in range(1, num_lines + 1)
        ]

    sparse_positions = accumulate(
        (1 << rng.randrange(54) for _ in range(499)), initial=-(1 << 56)
    )
    rows = [
        *book("dense", [*generate_lines(900), "a long tail of rare rare words"]),
        *(
            ('Été: "far/apart"', position, text)
            for position, text in zip(sparse_positions, generate_lines(500))
        ),
        *[
            ("ends", -(1 << 63), "not"),
            ("ends", -1, "good"),
            ("ends", 0, "tofu"),
            ("ends", (1 << 63) - 1, "bad shake"),
        ],
        *book("one line", ["x" * 48000]),
        *book("wordless", [None, "", "..."]),
        *book("", ["all words once"]),
    ]
    rng.shuffle(rows)
    return rows
