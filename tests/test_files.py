"""Tests for reading, parsing and writing rating files, using valid and malformed synthetic lines."""

import gzip
from itertools import count
from pathlib import Path

import pytest
from simrec.operators.ratings import clean_ratings
from simrec.plans import inputs, preparation, sql
from simrec.sources.tables import RATINGS_SCHEMA
from tests.support import make_df, collect_sorted, sql_rows

LINE_PARSING_CASES = {
    "u,b,4": ("ok", "u", "b", 4.0),
    " u ,B, 04.50 ,more,fields": ("ok", " u ", "B", 4.5),
    '"u,b",5': ("ok", '"u', 'b"', 5.0),
    " user_id,b,1": ("ok", " user_id", "b", 1.0),
    "": ("blank",),
    "  ": ("blank",),
    "user_id": ("header",),
    "user_id,b,4": ("header",),
    "\t": ("few_fields",),
    "u;b;4": ("few_fields",),
    ",b": ("few_fields",),
    ",b,9": ("empty_id",),
    "u,,4": ("empty_id",),
    **{
        f"u,b,{text}": ("bad_stars",)
        for text in ("", "4.", ".5", "+4", "4e0", "NaN", "4\n", "٤")
    },
    **{
        f"u,b,{text}": ("bad_stars",)
        for text in ("0.99", "5.01", "4 stars", '"4"', "9" * 400)
    },
}


@pytest.mark.parametrize("policy, expected", [("latest", 2), ("mean", 3), ("max", 5)])
def test_clean_ratings_deduplicates_by_policy_and_drops_invalid_rows(
    spark, policy, expected
):
    stars = [2, 5, 2, None, float("nan"), 6]
    ratings_df = make_df(
        spark, [(n, "u", "b", value) for n, value in enumerate(stars)], RATINGS_SCHEMA
    )
    assert collect_sorted(clean_ratings(ratings_df, policy)) == [("u", "b", expected)]


def test_activity_quantiles_are_within_rank_tolerance(spark, medium_data):
    activity = sql_rows(
        medium_data,
        f"""WITH complete AS (FROM train_ratings WHERE {sql.HAS_IDS}),
        {sql.ids_by_kind_cte("ids", "complete")}
        SELECT kind, count(*) FROM ids GROUP BY kind, id ORDER BY 2""",
    )
    profile = preparation.approx_activity_profile(spark, medium_data).collect()
    assert {row.kind for row in profile} == {"user", "business"}
    for row in profile:
        counts = [row_count for kind, row_count in activity if kind == row.kind]
        assert (row.row_count, row.id_count) == (sum(counts), len(counts))
        for percentile in (50, 90, 99):
            low, high = (
                int((percentile + offset) / 100 * len(counts)) for offset in (-0.4, 0.4)
            )
            assert row[f"p{percentile}"] in counts[low:high]
