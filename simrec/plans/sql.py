"""Common table expressions (DuckDB dialect) shared by the `..._SQL` constants."""

from collections.abc import Iterable

from simrec.functions.hashing import LinearFamily

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
IS_RATING = f"{HAS_IDS} AND stars BETWEEN 1 AND 5"
RMSE = "sqrt(avg(pow(prediction - stars, 2)))"


def latest_ratings_cte(name: str, source: str) -> str:
    return f"""{name} AS (
    SELECT * FROM {source} WHERE {IS_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY line_no DESC) = 1)"""


def visits_cte(name: str, source: str) -> str:
    return f"{name} AS (SELECT DISTINCT user_id, business_id FROM {source} WHERE {HAS_IDS})"


def parsed_lines_cte(name: str, lines: str) -> str:
    return f"""{name} AS (
    SELECT line_no, file_name, status,
        CASE status WHEN 'ok' THEN f[1] END AS user_id,
        CASE status WHEN 'ok' THEN f[2] END AS business_id,
        CASE status WHEN 'ok' THEN TRY_CAST(trim(f[3], ' ') AS DOUBLE) END AS stars
    FROM (
        SELECT *, string_split(raw_line, ',') AS f, CASE
            WHEN trim(raw_line, ' ') = '' THEN 'blank'
            WHEN f[1] = 'user_id' THEN 'header'
            WHEN len(f) < 3 THEN 'few_fields'
            WHEN f[1] = '' OR f[2] = '' THEN 'empty_id'
            WHEN regexp_full_match(f[3], ' *[0-9]+([.][0-9]+)? *')
                AND TRY_CAST(trim(f[3], ' ') AS DOUBLE) BETWEEN 1 AND 5 THEN 'ok'
            ELSE 'bad_stars' END AS status
        FROM {lines}))"""


def ids_by_kind_cte(name: str, source: str) -> str:
    return f"""{name} AS (
    SELECT 'user' AS kind, user_id AS id FROM {source} WHERE user_id IS NOT NULL
    UNION ALL SELECT 'business', business_id FROM {source} WHERE business_id IS NOT NULL)"""


RATINGS = latest_ratings_cte("ratings", "train_ratings")
VISITS = visits_cte("visits", "train_ratings")
HELD_OUT = f"held_out AS (SELECT * FROM test_ratings WHERE {IS_RATING})"
KINDS = "kinds(kind) AS (VALUES ('user'), ('business'))"
PARSED_LINES = f"{parsed_lines_cte('train', 'train_lines')},\n{parsed_lines_cte('test', 'test_lines')}"
RATINGS_FROM_LINES = f"""{PARSED_LINES},
{latest_ratings_cte("ratings", "train")},
held_out AS (SELECT * FROM test WHERE status = 'ok')"""
LISTED_PAIRS = """listed AS (
    SELECT DISTINCT least(business_id_1, business_id_2) AS business_id_1,
        greatest(business_id_1, business_id_2) AS business_id_2
    FROM listed_pairs WHERE business_id_1 <> business_id_2)"""
EVENTS = f"""events_once AS (
    SELECT DISTINCT * FROM rating_feed WHERE {IS_RATING} AND rated_at IS NOT NULL),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, business_id) AS versions FROM events_once
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY rated_at DESC, event_id DESC) = 1)"""
MERGED = f"""{RATINGS}, {EVENTS},
merged AS (
    SELECT user_id, business_id, coalesce(w.stars, r.stars) AS stars, event_id,
        CASE WHEN r.stars IS NULL THEN 'inserted' WHEN w.stars <> r.stars THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM ratings r FULL JOIN winners w USING (user_id, business_id))"""
ALL_VISITS = visits_cte(
    "all_visits",
    "(SELECT user_id, business_id FROM train_ratings"
    " UNION ALL SELECT user_id, business_id FROM rating_feed)",
)


def set_pairs(name: str = "pairs", sets: str = "visits", kind: str = "business") -> str:
    """Build CTEs for all business or user pairs whose sets overlap, with Jaccard similarity."""
    id_col, join_key = (
        ("business_id", "user_id") if kind == "business" else ("user_id", "business_id")
    )
    return f"""{name}_sized AS (SELECT *, count(*) OVER (PARTITION BY {id_col}) AS size FROM {sets}),
{name} AS (
    SELECT a.{id_col} AS {id_col}_1, b.{id_col} AS {id_col}_2, a.size AS size_1, b.size AS size_2,
        count(*) AS common, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM {name}_sized a JOIN {name}_sized b ON a.{join_key} = b.{join_key} AND a.{id_col} < b.{id_col}
    GROUP BY 1, 2, 3, 4)"""


SET_PAIRS = f"{VISITS},\n{set_pairs()}"
SYMMETRIC_PAIRS = """directed AS (
    SELECT business_id_1 AS business_id, business_id_2 AS similar_id, similarity FROM pairs
    UNION ALL SELECT business_id_2, business_id_1, similarity FROM pairs)"""


def signatures(
    family: LinearFamily, name: str = "signatures", sets: str = "visits"
) -> str:
    """Build a CTE of MinHash signatures for `sets`, using user indices derived from `visits`."""
    min_hashes = ", ".join(
        f"min(({a} * u + {b}) % {p} % m)" for a, b, p in family.coefficients
    )
    return f"""{name} AS (
    SELECT business_id, count(*) AS raters, [{min_hashes}] AS signature
    FROM {sets} JOIN (
        SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS u, count(*) OVER () AS m
        FROM visits GROUP BY user_id) USING (user_id)
    GROUP BY business_id)"""


def banded_pairs_cte(family: LinearFamily, pairs: str = "pairs") -> str:
    """Build `banded`: pairs with both signatures and the first matching two-row band, or null."""
    band_cases = " ".join(
        f"WHEN a.signature[{i + 1}:{i + 2}] = b.signature[{i + 1}:{i + 2}] THEN {i // 2}"
        for i in range(0, len(family), 2)
    )
    return f"""{signatures(family)},
banded AS (
    SELECT p.*, a.signature AS s1, b.signature AS s2, a.raters AS n1, b.raters AS n2,
        CASE {band_cases} END AS first_band
    FROM {pairs} p JOIN signatures a ON a.business_id = business_id_1
        JOIN signatures b ON b.business_id = business_id_2)"""


def correlations(
    name: str,
    kind: str,
    min_common: int,
    ratings: str = "ratings",
    value: str = "stars",
) -> str:
    """Build Pearson correlation CTEs for user or business pairs.

    The result has (id_1, id_2, common, jaccard, s) for pairs with at least `min_common` co-ratings.
    """
    id_col, join_key = (
        ("business_id", "user_id") if kind == "business" else ("user_id", "business_id")
    )
    return f"""{name}_sized AS (
    SELECT {id_col} AS id, {join_key} AS key, {value} AS x, count(*) OVER (PARTITION BY {id_col}) AS size
    FROM {ratings} QUALIFY size >= {min_common}),
{name} AS (
    SELECT a.id AS id_1, b.id AS id_2, count(*) AS common,
        count(*) / (a.size + b.size - count(*)) AS jaccard, {pearson("a.x", "b.x")} AS s
    FROM {name}_sized a JOIN {name}_sized b ON a.key = b.key AND a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING count(*) >= {min_common})"""


def pearson(x: str, y: str) -> str:
    return f"""CASE WHEN min({x}) = max({x}) OR min({y}) = max({y})
            OR round(corr({x}, {y}), 9) = 0 THEN 0 ELSE corr({x}, {y}) END"""


def means(name: str = "means", ratings: str = "ratings") -> str:
    return f"""{name} AS (
    SELECT user_id, count(*) AS n, avg(stars) AS mean FROM {ratings} GROUP BY user_id)"""


def links(name: str, pairs: str, condition: str = "true") -> str:
    return f"""{name} AS (
    SELECT id_1 AS id, id_2 AS neighbour_id, s FROM {pairs} WHERE s > 0 AND {condition}
    UNION ALL SELECT id_2, id_1, s FROM {pairs} WHERE s > 0 AND {condition})"""


def user_model(
    name: str, ratings: str = "ratings", min_common: int = 150, value: str = "stars"
) -> str:
    """Build the user-based model CTEs: `name`_pairs, `name`_links and `name`_means."""
    return f"""{correlations(f"{name}_pairs", "user", min_common, ratings, value)},
{links(f"{name}_links", f"{name}_pairs")},
{means(f"{name}_means", ratings)}"""


def item_model(
    name: str,
    ratings: str = "ratings",
    min_common: int = 500,
    min_jaccard_pct: int = 50,
) -> str:
    """Build the item-based model CTEs: `name`_pairs, `name`_links and `name`_means."""
    return f"""{correlations(f"{name}_pairs", "business", min_common, ratings)},
{links(f"{name}_links", f"{name}_pairs", f"jaccard >= {min_jaccard_pct} / 100")},
{means(f"{name}_means", ratings)}"""


def user_cf(
    name: str,
    model: str,
    ratings: str = "ratings",
    requests: str = "held_out",
    limit: int = 11,
    order: str = "ASC",
) -> str:
    """Build CTEs for user-based predictions (`name`) and the neighbours used (`name`_votes)."""
    return f"""{name}_votes AS (
    SELECT t.user_id, t.business_id, neighbour_id, s, r.stars AS neighbour_stars,
        m.mean AS neighbour_mean, count(*) OVER request AS available,
        row_number() OVER (request ORDER BY round(s, 9) {order}, neighbour_id)::INT AS place
    FROM (SELECT DISTINCT user_id, business_id FROM {requests}) t
        JOIN {model}_links l ON l.id = t.user_id
        JOIN {ratings} r ON r.user_id = neighbour_id AND r.business_id = t.business_id
        JOIN {model}_means m ON m.user_id = neighbour_id
    WINDOW request AS (PARTITION BY t.user_id, t.business_id) QUALIFY place <= {limit}),
{name} AS (
    SELECT t.*, coalesce(mean, 3.5) + coalesce(shift, 0) AS prediction,
        coalesce(used, 0)::INT AS neighbours, available, mean IS NOT NULL AS known_user
    FROM {requests} t LEFT JOIN {model}_means USING (user_id) LEFT JOIN (
        SELECT user_id, business_id, available, count(*) AS used,
            sum(s * (neighbour_stars - neighbour_mean)) / sum(s) AS shift
        FROM {name}_votes GROUP BY ALL) USING (user_id, business_id))"""


def item_cf(
    name: str, model: str, ratings: str = "ratings", requests: str = "held_out"
) -> str:
    """Build a CTE that scores each request as the weighted mean of all the user's ratings."""
    return f"""{name} AS (
    SELECT t.line_no, t.user_id, t.business_id, t.stars, count(s) AS neighbours,
        coalesce(sum(r.stars * coalesce(s, 1 / n)) / sum(coalesce(s, 1 / n)), 3.5) AS prediction
    FROM {requests} t LEFT JOIN {ratings} r ON r.user_id = t.user_id
        LEFT JOIN {model}_means m ON m.user_id = t.user_id
        LEFT JOIN {model}_links l ON l.id = t.business_id AND neighbour_id = r.business_id
    GROUP BY ALL)"""


USER_CF = f"{user_model('users')},\n{user_cf('user_cf', 'users')}"
ITEM_CF = f"{item_model('items')},\n{item_cf('item_cf', 'items')}"


def select_top_ten(scores: str, *extra_columns: str) -> str:
    """Build a SELECT of each user's ten highest-scoring rows in `scores`."""
    return f"""SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id)::INT AS place,
    {", ".join(["business_id", "score", *extra_columns])}
FROM {scores} QUALIFY place <= 10"""


def precision_and_recall(true_positives: str, predicted: str, ground_truth: str) -> str:
    """Build a SELECT of precision, recall and their underlying counts from three FROM clauses."""
    return f"""SELECT hits AS true_positives, found - hits AS false_positives,
    truth - hits AS false_negatives,
    hits / nullif(found, 0) AS pair_precision, hits / nullif(truth, 0) AS pair_recall
FROM (SELECT (SELECT count(*) FROM {true_positives}) AS hits, (SELECT count(*) FROM {predicted}) AS found,
    (SELECT count(*) FROM {ground_truth}) AS truth)"""


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)
