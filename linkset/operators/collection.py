"""Token sets stored as chunked arrays, the input format of the similarity operators."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.operators.skew import (
    HotKeys,
    split_by_bitmap_filter,
    skew_join,
    tiled_join,
    with_group_aggregates,
)
from linkset.scratch import counted, materialize, measure, release
from linkset.session import CHUNK_TOKENS

#: Jaccard similarity of a row returned by :func:`with_overlap_counts`.
SIMILARITY_EXPR = "n_shared / (n1 + n2 - n_shared) AS similarity"

_PAIR_COLUMNS = ("rid1", "rid2", "n1", "n2")
#: Mean token count above which an extra pass is cheaper than shuffling all sets.
_LONG_SET_THRESHOLD = 64


@dataclass(frozen=True)
class SetCollection:
    """Non-empty sets stored in ``chunks`` as ``(rid, n, part, tokens)``, where n is the set size.

    Most sets fit in one sorted array. An oversized set, such as the records of a frequent token,
    is hash-partitioned by token into several chunks, so equal sets are always split identically.
    When ``has_long_sets`` is true, each step shuffles only the sets it needs.
    """

    chunks: DataFrame
    n_chunks: int
    largest: int
    has_long_sets: bool = False

    @classmethod
    def of(cls, sets: DataFrame, min_size: int = 1) -> Self:
        """Build one set per ``rid`` from the distinct non-null tokens of all its rows."""
        chunk_size = CHUNK_TOKENS.get(sets.sparkSession)
        rows = sets.filter("rid IS NOT NULL AND size(tokens) > 0").select(
            "rid", "tokens"
        )
        oversized_rids, input_stats = measure(
            rows.groupBy("rid").agg(
                F.expr("sum(size(tokens)) length"), F.expr("count(*) n_rows")
            ),
            lambda rids: materialize(
                rids.filter(f"length > {chunk_size}").selectExpr("rid", "1 bulky")
            ),
            n_bulky=f"count_if(length > {chunk_size})",
            n_repeated="count_if(n_rows > 1)",
            is_long=f"coalesce(avg(length) > {_LONG_SET_THRESHOLD}, false)",
        )
        skip_shuffle = input_stats["is_long"] and not input_stats["n_repeated"]
        if input_stats["n_bulky"]:
            if skip_shuffle:
                flagged = rows.withColumn(
                    "bulky", F.when(F.size("tokens") > chunk_size, 1)
                )
            else:
                flagged = skew_join(rows, oversized_rids, ["rid"], "left")
            chunks = _build_single_chunk_sets(
                flagged.filter("bulky IS NULL"), skip_shuffle
            ).unionByName(
                _build_multi_chunk_sets(flagged.filter("bulky IS NOT NULL"), chunk_size)
            )
        else:
            chunks = _build_single_chunk_sets(rows, skip_shuffle)
        chunks, chunk_stats = measure(
            chunks.filter(f"n >= {max(min_size, 1)}"),
            n="count(*)",
            largest="coalesce(max(n), 0)",
        )
        release(oversized_rids)
        return cls(
            chunks, chunk_stats["n"], chunk_stats["largest"], input_stats["is_long"]
        )

    @property
    def is_split(self) -> bool:
        """Whether any set spans multiple chunks."""
        return self.largest > CHUNK_TOKENS.get(self.chunks.sparkSession)

    def records(self, *columns: str) -> DataFrame:
        """Return one row per record with the given columns, which must be equal across its chunks."""
        rows = self.chunks.selectExpr(*columns)
        return rows.distinct() if self.is_split else rows

    def tokens(self, *columns: str) -> DataFrame:
        """Return one row per record and ``token``, with the given columns."""
        return self.chunks.selectExpr(*columns, "explode(tokens) AS token")

    def showing_only(self, vocabulary: DataFrame) -> Self:
        """Filter each token array to ``vocabulary``, keeping every record and its original ``n``."""
        chunk_keys = ["rid", "n", "part"]
        matched_tokens = skew_join(
            self.tokens(*chunk_keys), vocabulary, ["token"], "left_semi"
        )
        chunks = (
            matched_tokens.unionByName(
                self.chunks.select(*chunk_keys), allowMissingColumns=True
            )
            .groupBy(*chunk_keys)
            .agg(F.expr("sort_array(collect_list(token)) AS tokens"))
        )
        return replace(self, chunks=materialize(chunks))


def with_overlap_counts(
    pairs: DataFrame, left: SetCollection, right: SetCollection
) -> DataFrame:
    """Add the intersection size ``n_shared`` to distinct left/right pairs ``(rid1, rid2, n1, n2)``."""
    pairs, n_pairs = counted(pairs.select(*_PAIR_COLUMNS))
    is_single_chunk = F.expr(
        f"greatest(n1, n2) <= {CHUNK_TOKENS.get(pairs.sparkSession)}"
    )
    joined = pairs.filter(is_single_chunk)
    for side, collection, other in ((1, left, right), (2, right, left)):
        rid = f"rid{side}"
        arrays = collection.chunks.selectExpr(
            f"rid AS {rid}", f"tokens AS tokens{side}"
        )
        if (
            collection.has_long_sets
            and dict(pairs.dtypes)[rid] == dict(arrays.dtypes)[rid]
        ):
            arrays, _ = split_by_bitmap_filter(arrays, pairs, rid)
        hot_keys = HotKeys.find(pairs, [rid], at_most=min(n_pairs, other.n_chunks))
        joined = hot_keys.join(joined, arrays)
    overlaps = joined.selectExpr(
        *_PAIR_COLUMNS, "bigint(size(array_intersect(tokens1, tokens2))) n_shared"
    )
    if not (left.is_split or right.is_split):
        return overlaps
    # For pairs with a multi-chunk set, probe the larger set with the tokens of the smaller one.
    large_pairs = pairs.filter(~is_single_chunk)
    swap_rids = {"rid1": "_flipped", "rid2": "rid1", "_flipped": "rid2"}
    from_left = explode_shared_tokens(large_pairs.filter("n1 <= n2"), left, right)
    from_right = explode_shared_tokens(
        large_pairs.filter("n1 > n2").withColumnsRenamed(swap_rids), right, left
    )
    shared_tokens = from_left.unionByName(from_right.withColumnsRenamed(swap_rids))
    grouped = shared_tokens.unionByName(large_pairs, allowMissingColumns=True).groupBy(
        *_PAIR_COLUMNS
    )
    return overlaps.unionByName(grouped.agg(F.expr("count(token) AS n_shared")))


def explode_shared_tokens(
    pairs: DataFrame, left: SetCollection, right: SetCollection
) -> DataFrame:
    """Return one row per pair ``(rid1, rid2, ...)`` and ``token`` present in both of its sets.

    Cost scales with the left sets, so this suits right sets that are much larger or multi-chunk.
    """
    arrays = left.chunks.selectExpr("rid AS rid1", "tokens")
    max_parts = left.largest // CHUNK_TOKENS.get(pairs.sparkSession) + 1
    probes = tiled_join(pairs, arrays, ["rid1"], at_most=(right.n_chunks, max_parts))
    probes = probes.withColumn("token", F.explode("tokens")).drop("tokens")
    right_tokens = right.tokens("rid AS rid2")
    return skew_join(
        probes, right_tokens, ["rid2", "token"], "left_semi", at_most=left.n_chunks
    )


def with_set_sizes(pairs: DataFrame, collection: SetCollection) -> DataFrame:
    """Add set sizes ``n1`` and ``n2``, dropping pairs whose ``rid1`` or ``rid2`` has no set."""
    pairs, n_pairs = counted(pairs)
    for side in "12":
        sizes = collection.records(f"rid AS rid{side}", f"n AS n{side}")
        pairs = skew_join(pairs, sizes, [f"rid{side}"], at_most=n_pairs)
    return pairs


def _build_single_chunk_sets(rows: DataFrame, skip_shuffle: bool) -> DataFrame:
    tokens_sql = "tokens" if skip_shuffle else "flatten(collect_list(tokens))"
    distinct_tokens = F.expr(f"sort_array(array_except({tokens_sql}, array(NULL)))")
    if skip_shuffle:
        # Wrap the array in a generator so it is evaluated once, not once per expression that reads it.
        sets = rows.select("rid", F.explode(F.array(distinct_tokens)).alias("tokens"))
    else:
        sets = rows.groupBy("rid").agg(distinct_tokens.alias("tokens"))
    return sets.selectExpr("rid", "bigint(size(tokens)) AS n", "0L AS part", "tokens")


def _build_multi_chunk_sets(rows: DataFrame, chunk_size: int) -> DataFrame:
    tokens = rows.selectExpr("rid", "explode(tokens) AS token").filter(
        "token IS NOT NULL"
    )
    tokens, n_tokens = counted(tokens.distinct())
    return (
        with_group_aggregates(tokens, ["rid"], at_most=n_tokens, n=F.count("*"))
        .groupBy(
            "rid", "n", F.expr(f"pmod(xxhash64(token), ceil(n / {chunk_size})) AS part")
        )
        .agg(F.expr("sort_array(collect_list(token)) AS tokens"))
    )
