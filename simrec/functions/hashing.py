"""MinHash families and column expressions over their signatures."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_union,
    coalesce,
    col,
    expr,
    least,
    nullifzero,
    posexplode,
    size,
    zip_with,
)


@dataclass(frozen=True)
class LinearFamily:
    """Hash functions ((a * u + b) mod p) mod m over m element indices u, one per (a, b, p)."""

    coefficients: tuple[tuple[int, int, int], ...]

    def __len__(self) -> int:
        return len(self.coefficients)

    def hashes(self, index_col: str, universe_size: int) -> list[str]:
        """Return one SQL expression per hash function over a BIGINT column of element indices."""
        modulus = max(universe_size, 1)
        return [
            f"({a} * {index_col} + {b}) % {p} % {modulus}"
            for a, b, p in self.coefficients
        ]


@dataclass(frozen=True)
class SeededFamily:
    """Seeded 64-bit hash functions that need no element index and have negligible collisions."""

    length: int
    seed: int = 1

    def __len__(self) -> int:
        return self.length

    def hashes(self, digest_col: str) -> list[str]:
        """Return one SQL expression per hash function over a column of 64-bit element digests."""
        return [
            f"xxhash64(xxhash64({self.seed}, {i}), {digest_col})"
            for i in range(self.length)
        ]


HashFamily = LinearFamily | SeededFamily

# Coefficients (a, b, p) of the three fixed families, one band of two hashes per line. Stored
# signatures depend on these values and on their order.
HASHES_12 = LinearFamily(
    (
        (913, 901, 24593),
        (14, 23, 769),
        (1, 101, 193),
        (17, 91, 1543),
        (387, 552, 98317),
        (11, 37, 3079),
        (2, 63, 97),
        (41, 67, 6151),
        (91, 29, 12289),
        (3, 79, 53),
        (73, 803, 49157),
        (8, 119, 389),
    )
)
HASHES_20 = LinearFamily(
    (
        (913, 51, 24593),
        (54, 23, 769),
        (622, 321, 6291469),
        (1, 101, 193),
        (17, 91, 1543),
        (765, 345, 3145739),
        (387, 552, 98317),
        (11, 37, 3079),
        (2, 63, 97),
        (41, 67, 6151),
        (543, 342, 1572869),
        (291, 29, 12289),
        (3, 79, 53),
        (473, 83, 49157),
        (8, 119, 389),
        (321, 445, 196613),
        (951, 340, 393241),
        (531, 300, 786433),
        (224, 21, 25165843),
        (987, 21, 12582917),
    )
)
HASHES_28 = LinearFamily(
    (
        (913, 51, 24593),
        (2, 59, 53),
        (232, 45, 201326611),
        (54, 23, 769),
        (622, 321, 6291469),
        (1, 101, 193),
        (431, 21, 805306457),
        (17, 91, 1543),
        (765, 345, 3145739),
        (387, 552, 98317),
        (11, 37, 3079),
        (2123, 222, 100663319),
        (2, 63, 97),
        (543, 342, 1572869),
        (145, 234, 25165843),
        (41, 67, 6151),
        (333, 112, 50331653),
        (333, 21, 1610612741),
        (291, 29, 12289),
        (3, 79, 53),
        (432, 14, 402653189),
        (321, 445, 196613),
        (951, 340, 393241),
        (531, 300, 786433),
        (473, 83, 49157),
        (224, 21, 25165843),
        (8, 119, 389),
        (987, 21, 12582917),
    )
)

# Prefer fewer than 30 or more than 100 hashes. In between, Spark codegen fuses all their aggregates
# into one method, which can stall the JVM's JIT compiler for half a minute.
SEEDED_108 = SeededFamily(108)


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme that splits a signature into bands of `width` consecutive values."""

    family: HashFamily
    width: int = 2

    def __post_init__(self):
        if not 1 <= self.width <= len(self.family):
            raise ValueError(
                f"a band holds 1 to {len(self.family)} values, not {self.width}"
            )

    @property
    def bands(self) -> int:
        return len(self.family) // self.width

    def catch_chance(self, similarity: float) -> float:
        """Return the probability of a collision in any band at this similarity (ideal hashes)."""
        return 1 - (1 - similarity**self.width) ** self.bands

    def buckets(self) -> Column:
        """Explode `signature` into (band, bucket) rows, where `bucket` holds the band's values."""
        values = self._per_band(f"array({self._values('signature')})")
        return posexplode(values).alias("band", "bucket")

    def bucket_keys(self) -> Column:
        """Return an array of 64-bit bucket hashes, which are cheaper join keys than raw buckets."""
        return self._per_band(f"xxhash64(band, {self._values('signature')})")

    def first_band(
        self, left: str = "signature_1", right: str = "signature_2"
    ) -> Column:
        """Return the index of the first band in which two signatures match, or null if none."""
        matches = self._per_band(
            f"array({self._values(left)}) = array({self._values(right)})"
        )
        return (nullifzero(array_position(matches, True)) - 1).cast("int")

    def _values(self, signature: str) -> str:
        return ", ".join(
            f"{signature}[band * {self.width} + {i}]" for i in range(self.width)
        )

    def _per_band(self, expression: str) -> Column:
        """Evaluate `expression` per band in a loop, so generated code stays small."""
        return expr(f"transform(sequence(0, {self.bands - 1}), band -> {expression})")


def content_digests(*columns: str) -> list[Column]:
    """Aggregate rows into `digest_a` and `digest_b`, an order-independent 128-bit fingerprint."""
    content = ", ".join(columns)
    return [
        expr(f"bit_xor(xxhash64('{half}', {content})) AS digest_{half}")
        for half in "ab"
    ]


def estimate_jaccard(left: str = "signature_1", right: str = "signature_2") -> Column:
    """Return the fraction of matching positions, an unbiased estimate of Jaccard similarity."""
    return expr(
        f"size(filter({left}, (value, i) -> value = {right}[i])) / size({left})"
    )


def signature_value_jaccard(
    left: str = "signature_1", right: str = "signature_2"
) -> Column:
    """Return the Jaccard similarity of two signatures' sets of values, ignoring position."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def union_signature(left: str, right: str) -> Column:
    """Return the signature of the union of two sets, treating a null `right` as the empty set."""
    return coalesce(zip_with(left, right, lambda x, y: least(x, y)), col(left))
