"""Batch updates that apply the feed to stored tables and models built from the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from simrec.jobs import refresh, retraining
from simrec.operators.feed import with_outcome
from simrec.operators.listings import match_newcomers
from simrec.operators.ratings import clean_ratings
from simrec.plans import inputs, sql
from simrec.sources.tables import read_table, table_path


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored ratings and return each rating with its merge outcome."""
    train, feed = _read_train_and_feed(spark, data_dir)
    store = inputs.open_output_store(spark, output_path, "ratings")
    with store.change() as change:
        refresh.store_ratings(change, clean_ratings(train))
    with store.change() as change:
        refresh.merge_feed(change, feed)
    return with_outcome(store.read("ratings"))


MERGE_RATING_FEED_SQL = f"WITH {sql.MERGED} SELECT * FROM merged"


def extend_id_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Append the feed's new IDs to the stored index, preserving existing indices."""
    train, feed = _read_train_and_feed(spark, data_dir)
    store = inputs.open_output_store(spark, output_path, "id_index")
    with store.change() as change:
        before = refresh.store_id_index(change, train)
    with store.change() as change:
        refresh.extend_index(change, feed)
    return refresh.before_and_after(
        before, store.read("id_index"), ["kind", "id"]
    ).selectExpr("kind", "id", "old_idx IS NULL AS is_new", "old_idx", "new_idx AS idx")


EXTEND_ID_INDEX_SQL = f"""WITH {sql.ids_by_kind_cte("known", "train_ratings")},
{sql.ids_by_kind_cte("fed", "rating_feed")},
numbered AS (
    SELECT kind, id, bool_and(is_new) AS is_new,
        row_number() OVER (PARTITION BY kind ORDER BY bool_and(is_new), id) - 1 AS idx
    FROM (SELECT *, false AS is_new FROM known UNION ALL SELECT *, true FROM fed) GROUP BY kind, id)
SELECT kind, id, is_new, CASE WHEN NOT is_new THEN idx END AS old_idx, idx FROM numbered"""


def refresh_similar_pairs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Update the stored similar business pairs from the feed and return each pair's outcome."""
    train, feed = _read_train_and_feed(spark, data_dir)
    store = inputs.open_output_store(spark, output_path, "similar_pairs")
    with store.change() as change:
        before = refresh.store_similar_pairs(change, train)
    with store.change() as change:
        refresh.update_similar_pairs(change, feed)
    old_similarity = col("old_similarity")
    new_similarity = col("new_similarity")
    outcome = (
        when(old_similarity.isNull(), "added")
        .when(new_similarity.isNull(), "removed")
        .when(old_similarity != new_similarity, "changed")
        .otherwise("kept")
    )
    join_keys = ["business_id_1", "business_id_2"]
    pairs = refresh.before_and_after(before, store.read("similar_pairs"), join_keys)
    return pairs.withColumn("outcome", outcome)


REFRESH_SIMILAR_PAIRS_SQL = f"""WITH {sql.SET_PAIRS}, {sql.ALL_VISITS},
{sql.set_pairs("later", "all_visits")}
SELECT business_id_1, business_id_2, a.similarity AS old_similarity, b.similarity AS new_similarity,
    CASE WHEN a.similarity IS NULL THEN 'added' WHEN b.similarity IS NULL THEN 'removed'
        WHEN a.similarity <> b.similarity THEN 'changed' ELSE 'kept' END AS outcome
FROM (FROM pairs WHERE similarity >= 0.5) a
    FULL JOIN (FROM later WHERE similarity >= 0.5) b USING (business_id_1, business_id_2)"""


def refresh_user_neighbours(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Update the stored user correlations from the feed and return old and new values per pair."""
    train, feed = _read_train_and_feed(spark, data_dir)
    store = inputs.open_output_store(spark, output_path, "neighbour_pairs")
    with store.change() as change:
        before = refresh.store_neighbour_pairs(change, clean_ratings(train))
    with store.change() as change:
        refresh.update_neighbour_pairs(change, feed)
    after = store.read("neighbour_pairs")
    return refresh.before_and_after(before, after, ["user_id_1", "user_id_2"])


REFRESH_USER_NEIGHBOURS_SQL = f"""WITH {sql.MERGED}, {sql.correlations("earlier", "user", 150)},
{sql.correlations("later", "user", 150, "merged")}
SELECT id_1 AS user_id_1, id_2 AS user_id_2, a.common AS old_common, a.s AS old_similarity,
    b.common AS new_common, b.s AS new_similarity
FROM (FROM earlier WHERE s > 0) a FULL JOIN (FROM later WHERE s > 0) b USING (id_1, id_2)"""


def match_new_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match businesses first seen in the feed to known businesses with similar rater sets."""
    return match_newcomers(*_read_train_and_feed(spark, data_dir))


MATCH_NEW_BUSINESSES_SQL = f"""WITH {sql.VISITS}, {sql.visits_cte("fed", "rating_feed")},
known AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS n FROM visits),
fresh AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS n
    FROM fed ANTI JOIN visits USING (business_id))
SELECT fresh.business_id AS new_business_id, known.business_id AS known_business_id,
    count(*) AS common_users, count(*) / (fresh.n + known.n - count(*)) AS similarity
FROM fresh JOIN known USING (user_id) GROUP BY 1, 2, fresh.n, known.n HAVING similarity >= 0.5"""


def retrain_and_rescore(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Retrain, stopping and resuming after the merge step, and return old and new predictions."""
    train, feed = _read_train_and_feed(spark, data_dir)
    store = inputs.open_output_store(spark, output_path, "retraining")
    retraining.initialize_store(
        store, clean_ratings(train), inputs.held_out(spark, data_dir)
    )
    run_id = table_path(data_dir, "rating_feed")
    retraining.retrain(store, feed, run_id, until="merge")
    retraining.retrain(store, feed, run_id)
    before, after = (
        store.read(f"{prefix}predictions").drop("stars") for prefix in ("previous_", "")
    )
    return refresh.before_and_after(
        before, after, ["line_no", "user_id", "business_id"]
    )


RETRAIN_AND_RESCORE_SQL = f"""WITH {sql.MERGED}, {sql.HELD_OUT}, {sql.USER_CF},
{sql.user_model("renewed", "merged")}, {sql.user_cf("rescored", "renewed", "merged")}
SELECT line_no, a.user_id, a.business_id, a.prediction AS old_prediction,
    b.prediction AS new_prediction
FROM user_cf a JOIN rescored b USING (line_no)"""


def _read_train_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_ratings"), read_table(
        spark, data_dir, "rating_feed"
    )
