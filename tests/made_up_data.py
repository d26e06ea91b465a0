"""A small, fully synthetic test dataset covering the edge cases that the jobs must handle.

It includes hot keys (two chains and a user who rates everything), groups of duplicate accounts and
listings, users with constant ratings, unusual ids, invalid stars, duplicate rows and deliberately
malformed lines.
"""

import random
from datetime import datetime, timedelta

NAN = float("nan")
EDGE_CASE_IDS = [
    "",
    " a",
    "a ",
    "a",
    "A",
    "é",
    "é",
    "￮",
    "\U0001f600",
    '"q',
    "x,y",
    "1:z",
]
INVALID_STARS = [None, NAN, 0.0, -1.0, 5.5, float("inf")]
MALFORMED_LINES = [
    "",
    "   ",
    "user_id, business_id, stars",
    "user_id",
    "guest1;chain;4",
    "guest1,mall0",
    ",chain,4",
    "guest1,,4",
    "guest2,mall0,4.",
    "guest2,mall1,.5",
    "guest2,mall2,4e0",
    "guest2,chain,nan",
    "guest2,chain,٤",
    "guest2,chain,\t4",
    '"guest3","chain","4"',
    '"guest3,chain", 04.50 ,more,fields',
    " user_id,chain,3",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    train_rows = _inject_dirty_rows(_make_ratings(rng), rng)
    users = sorted({user for user, _, _ in train_rows if user is not None})
    businesses = sorted(
        {business for _, business, _ in train_rows if business is not None}
    )
    test_rows = _inject_dirty_rows(_make_later_ratings(users, businesses, rng), rng)
    feed_rows = _inject_dirty_rows(_make_later_ratings(users, businesses, rng), rng)
    feed_rows += [
        (user, "relisted", stars)
        for user, business, stars in train_rows
        if business == "twin0"
    ]
    candidate_ids = [*businesses, "unknown", "lost", None]
    listed_pairs = [tuple(rng.choices(candidate_ids, k=2)) for _ in range(80)]
    listed_pairs += [
        ("chain", "mall0"),
        ("mall0", "chain"),
        ("twin0", "twin1"),
        ("a", "a"),
        ("x", "y"),
    ]
    return {
        "train_ratings": [(3 * n - 50, *row) for n, row in enumerate(train_rows)],
        "test_ratings": [(3 * n - 50, *row) for n, row in enumerate(test_rows)],
        "train_lines": _make_csv_lines(train_rows, rng),
        "test_lines": _make_csv_lines(test_rows, rng),
        "rating_feed": _make_events(feed_rows, rng),
        "listed_pairs": listed_pairs,
    }


def _make_ratings(rng: random.Random) -> list[tuple]:
    def add_noise(stars: float) -> float:
        return min(5.0, max(1.0, stars + rng.choice([-1, -0.5, 0, 0, 1])))

    base_stars = {f"shop{n}": float(rng.randint(1, 5)) for n in range(260)}
    rows = []
    for n in range(12):
        rated_shops = [
            shop for shop in base_stars if rng.random() < (0.97 if n < 10 else 0.62)
        ]
        rows += [
            (f"regular{n}", shop, add_noise(base_stars[shop])) for shop in rated_shops
        ]
    rows += [
        (f"copy{n}", *row[1:]) for n in range(4) for row in rows if row[0] == "regular0"
    ]
    rows += [(f"steady{n}", shop, 3.3) for n in range(2) for shop in base_stars]
    rows += [("contrarian", shop, 6 - stars) for shop, stars in base_stars.items()]
    for n in range(820):
        user_baseline = float(rng.randint(1, 5))
        rating_probs = {
            "chain": 0.98,
            "other chain": 0.7,
            "mall0": 0.98,
            "mall1": 0.8,
            "mall2": 0.6,
        }
        businesses = [
            business for business, prob in rating_probs.items() if rng.random() < prob
        ]
        businesses += [f"kiosk{rng.randrange(60)}"] * (n < 150)
        rows += [
            (f"guest{n}", business, add_noise(user_baseline)) for business in businesses
        ]
    rows += [
        (f"guest{n}", f"twin{copy_index}", 4.0)
        for n in range(3)
        for copy_index in range(14)
    ]
    rows += [
        (f"walker{n + offset}", f"row{n}", 3.0)
        for n in range(12)
        for offset in range(3)
    ]
    rows += [
        (user, business, add_noise(3))
        for user in EDGE_CASE_IDS
        for business in EDGE_CASE_IDS
        if rng.random() < 0.7
    ]
    return rows + [
        ("bot", business, add_noise(3))
        for business in sorted({business for _, business, _ in rows})
    ]


def _make_later_ratings(
    users: list[str], businesses: list[str], rng: random.Random
) -> list[tuple]:
    hot_users = [
        "bot",
        "regular0",
        "regular11",
        "copy1",
        "steady0",
        "contrarian",
        "newcomer",
    ]
    hot_businesses = ["chain", "other chain", "mall1", "mall2", "just opened"]
    return [
        (
            rng.choice(rng.choice([users, hot_users])),
            rng.choice(rng.choice([businesses, hot_businesses])),
            float(rng.randint(1, 5)),
        )
        for _ in range(300)
    ]


def _inject_dirty_rows(rows: list[tuple], rng: random.Random) -> list[tuple]:
    updatable_rows = [row for row in rows if not row[0].startswith(("copy", "steady"))]
    dirty_rows = [
        (None, "chain", 4.0),
        ("ghost", None, 4.0),
        (None, None, None),
        ("ghost", "void", NAN),
    ]
    dirty_rows += [
        (user, business, 2.0) for user, business, _ in rng.sample(updatable_rows, 20)
    ]
    dirty_rows += [(*rng.choice(rows)[:2], stars) for stars in INVALID_STARS * 3]
    all_rows = rows + dirty_rows + rng.sample(rows, 20)
    rng.shuffle(all_rows)
    return all_rows


def _make_csv_lines(rows: list[tuple], rng: random.Random) -> list[tuple]:
    texts = [
        ",".join("" if field is None else str(field) for field in row) for row in rows
    ]
    texts += MALFORMED_LINES
    rng.shuffle(texts)
    file_names = ["a=1.csv", "b/c d.csv", "é.csv"]
    lines = [
        (2 * n, file_names[3 * n // len(texts)], text) for n, text in enumerate(texts)
    ]
    return [(-1, "", "user_id,business_id,stars"), *lines]


def _make_events(rows: list[tuple], rng: random.Random) -> list[tuple]:
    events = []
    for event_id, row in zip(rng.sample(range(-20, 10_000), len(rows)), rows):
        rated_at = datetime(2024, 3, 9) + timedelta(hours=12 * rng.randrange(6))
        delay = timedelta(hours=rng.choice([-1, 0, 24, 200]), seconds=rng.randrange(2))
        events.append(
            (
                event_id,
                *row,
                rated_at if rng.random() < 0.97 else None,
                rated_at + delay,
            )
        )
    return events + rng.sample(events, 30)
