"""Sparse matrix representation for comparing sets and rating vectors."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id, when

from simrec.concurrency import run_concurrently
from simrec.functions.hashing import content_digests
from simrec.functions.measures import pair_count
from simrec.operators.key_filter import choose_join_key, prune_rare_keys
from simrec.operators.pairs import (
    select_pair_side,
    symmetrize_pairs,
    canonicalize_pairs,
)
from simrec.operators.ranking import add_monotonic_ids, rank_in_groups
from simrec.operators.skew import join_totals, get_max_size, split_join
from simrec.settings import get_tile_size
from simrec.workspace import materialize

_CONTENT_KEY_COLUMNS = ["size", "digest_a", "digest_b"]


class _Members(NamedTuple):
    table: DataFrame
    max_size: int
    share_rows: bool


class _Columns(NamedTuple):
    table: DataFrame
    max_popularity: int


class SparseMatrix:
    """A sparse id-by-key matrix with optional values, e.g. businesses by users or vice versa.

    Each id maps to a matrix *row*. When many ids have identical contents, duplicates share one row
    so that they are compared only once. Rows and keys are encoded as BIGINTs to keep strings out of
    large shuffles. Searches return row pairs, which `id_pairs` expands back to ids.

    `entries` must be unique by (id, key) and should be materialized. To correlate rows, set `value`
    to the `stars` column of the entries or to one derived from it. Ids with fewer than `min_size`
    keys are excluded.
    """

    def __init__(
        self,
        entries: DataFrame,
        id: str,
        key: str,
        value: str | None = None,
        min_size: int = 1,
    ):
        self.spark = entries.sparkSession
        self.id = id
        self.values = ["value"] if value else []
        self.entries = entries.selectExpr(
            f"{id} AS id",
            f"{key} AS key",
            *([f"{value} AS value", "stars"] if value else []),
        )
        self._min_size = min_size

    @property
    def members(self) -> DataFrame:
        """The id-to-row mapping: (id, row, size, copies, seat), plus (mean, varies) with values.

        Row codes increase with the row's smallest id. `copies` is the number of ids in the row, and
        `seat` is the id's rank among them. `mean` is the average of the stars, and `varies` is true
        if the values are not all equal.
        """
        return self._members.table

    @property
    def rows(self) -> DataFrame:
        """The first member of every row."""
        return self.members.where("seat = 1")

    @property
    def columns(self) -> DataFrame:
        """The keys shared by multiple ids, with their frequency: (key, popularity, col).

        The counts may omit ids with fewer than `min_size` keys.
        """
        return self._columns.table.where("popularity > 1")

    @cached_property
    def cells(self) -> DataFrame:
        """The encoded entries of shared keys: (row, size, col, popularity[, value])."""
        return materialize(self._coded_entries())

    @cached_property
    def ranked_cells(self) -> DataFrame:
        """The cells with `depth`, their rank within the row by descending key popularity."""
        cells = self._coded_entries()
        order = [desc("popularity"), "col"]
        ranked = rank_in_groups(
            cells, ["row"], order, "size", "depth", self._members.max_size
        )
        return materialize(ranked)

    def entries_of(self, rows: DataFrame) -> DataFrame:
        """Return the entries (row, size, key[, value, stars]) for a subset of `self.rows`."""
        return join_totals(
            self._eligible,
            rows.select("id", "row", "size"),
            ["id"],
            "size",
            max_size=self._members.max_size,
            all_totals=self.members,
        ).drop("id")

    def share_of(self, ids: DataFrame) -> float:
        """Return the fraction of the members' entries that belong to the given ids."""
        selected = self.members.join(
            ids.selectExpr(f"{self.id} AS id"), "id", "left_semi"
        )
        count, total = (
            df.agg(F.sum("size")).first()[0] for df in (selected, self.members)
        )
        return count / total if count else 0.0

    def marking(self, ids: DataFrame) -> DataFrame:
        """Return the ranked cells with a `touched` flag for rows that contain any of `ids`."""
        selected = self.members.join(
            ids.selectExpr(f"{self.id} AS id"), "id", "left_semi"
        )
        flags = materialize(selected.selectExpr("row", "true AS touched").distinct())
        flagged = join_totals(
            self.ranked_cells,
            flags,
            ["row"],
            "size",
            "left",
            self._members.max_size,
            self.rows,
        )
        return flagged.fillna(False, ["touched"])

    def with_copy_pairs(self, pairs: DataFrame) -> DataFrame:
        """Extend pairs of distinct rows with a self-pair and its metrics for each shared row."""
        if not self._members.share_rows:
            return pairs
        self_pairs = self.rows.where("copies > 1").selectExpr(
            "row AS row_1",
            "row AS row_2",
            "size AS size_1",
            "size AS size_2",
            "size AS common",
            "1D AS similarity",
            *(["if(varies, 1D, 0D) AS correlation"] if self.values else []),
        )
        return pairs.union(self_pairs.select(pairs.columns))

    def with_weight(self, pairs: DataFrame) -> DataFrame:
        """Add `weight`, the number of id pairs that each row pair represents."""
        cross_count = col("copies_1") * col("copies_2")
        weight = when(col("row_1") == col("row_2"), pair_count("copies_1")).otherwise(
            cross_count
        )
        return (
            self.with_copies(pairs)
            .withColumn("weight", weight)
            .drop("copies_1", "copies_2")
        )

    def with_copies(self, pairs: DataFrame) -> DataFrame:
        """Add `copies_1` and `copies_2`, the number of ids on each side of a row pair."""
        if not self._members.share_rows:
            return pairs.selectExpr("*", "1L AS copies_1", "1L AS copies_2")
        for side in (1, 2):
            copy_counts = select_pair_side(
                self.rows.where("copies > 1"), side, "row", "copies"
            )
            pairs = pairs.join(copy_counts, f"row_{side}", "left")
        return pairs.fillna(1, ["copies_1", "copies_2"])

    def id_pairs(self, pairs: DataFrame) -> DataFrame:
        """Expand (row_1, row_2) into all of their id pairs, with the smaller id first."""
        expanded = self._name_ends(pairs, self.members, self.members)
        unique_pairs = expanded.where(f"row_1 != row_2 OR {self.id}_1 < {self.id}_2")
        return canonicalize_pairs(unique_pairs.drop("row_1", "row_2"), self.id)

    def id_pairs_between(self, pairs: DataFrame, first_ids: DataFrame) -> DataFrame:
        """Expand row pairs into id pairs where only the first id is in `first_ids`."""
        selected = first_ids.selectExpr(f"{self.id} AS id")
        left, right = (
            self.members.join(selected, "id", how) for how in ("semi", "anti")
        )
        return self._name_ends(symmetrize_pairs(pairs, "row"), left, right).drop(
            "row_1", "row_2"
        )

    @cached_property
    def _eligible(self) -> DataFrame:
        return prune_rare_keys(self.entries, ["id"], self._min_size)

    @cached_property
    def _members(self) -> _Members:
        """Assign ids to rows, detecting duplicate contents by size and a 128-bit digest."""
        aggs = content_digests(*self.entries.columns[1:])
        if self.values:
            aggs += [
                expr("avg(stars) AS mean"),
                expr("min(value) < max(value) AS varies"),
            ]
        profiles = self._eligible.groupBy("id").agg(F.count("*").alias("size"), *aggs)
        profiles = add_monotonic_ids(
            profiles.where(f"size >= {self._min_size}"), ["id"], "code"
        )
        groups = profiles.groupBy(_CONTENT_KEY_COLUMNS).agg(
            F.min("code").alias("row"), F.count("*").alias("copies")
        )
        max_size, max_copies = (
            n or 0 for n in groups.agg(F.max("size"), F.max("copies")).first()
        )
        # A few duplicates are cheaper to compare pairwise than to merge.
        share_rows = max_copies**2 > get_tile_size(self.spark)
        if share_rows:
            table = join_totals(
                profiles, materialize(groups), _CONTENT_KEY_COLUMNS, "copies"
            )
            ranked = rank_in_groups(
                table, ["row"], ["code"], "copies", "seat", max_copies
            )
            table = materialize(ranked)
        else:
            table = profiles.selectExpr(
                "*", "code AS row", "1L AS copies", "1L AS seat"
            )
        return _Members(
            table.drop("code", "digest_a", "digest_b"), max_size, share_rows
        )

    @cached_property
    def _columns(self) -> _Columns:
        key_counts = self._eligible.groupBy("key").agg(F.count("*").alias("popularity"))
        table = materialize(key_counts.withColumn("col", monotonically_increasing_id()))
        return _Columns(table, get_max_size(table, "popularity"))

    def _coded_entries(self) -> DataFrame:
        """Encode the entries, shuffling ids and keys as hashes when those are collision-free."""
        entries = self._eligible
        members, columns = run_concurrently(
            self.spark, lambda: self._members, lambda: self._columns
        )
        # An id excluded by `min_size` could have an undetected hash collision with a member.
        id = (
            choose_join_key(entries, members.table, "id")
            if self._min_size <= 1
            else col("id")
        )
        key = choose_join_key(entries, columns.table, "key")
        ids = members.table.withColumn("id", id)
        keys = self.columns.withColumn("key", key)
        rows = ids.where("seat = 1").select("id", "row", "size")
        cells = entries.withColumns({"id": id, "key": key})
        cells = join_totals(
            cells, rows, ["id"], "size", max_size=members.max_size, all_totals=ids
        )
        cells = join_totals(
            cells, keys, ["key"], "popularity", max_size=columns.max_popularity
        )
        return cells.select("row", "size", "col", "popularity", *self.values)

    def _name_ends(
        self, pairs: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        side_dfs = [ids.withColumnRenamed("id", self.id) for ids in (left, right)]
        if not self._members.share_rows:
            for side, ids in enumerate(side_dfs, 1):
                pairs = pairs.join(
                    select_pair_side(ids, side, "row", self.id), f"row_{side}"
                )
            return pairs
        pairs = self.with_copies(pairs)
        for side, ids in enumerate(side_dfs, 1):
            ids = select_pair_side(ids, side, "row", self.id, "copies")
            pairs = split_join(pairs, ids, [f"row_{side}"], f"copies_{side}")
        return pairs.drop("copies_1", "copies_2")
