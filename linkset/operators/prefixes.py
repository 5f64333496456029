"""The stages of a prefix-filter join as separate DataFrames, for inspection and tuning.

If all sets use the same token order, two similar sets must share a token in their prefixes.
Ordering rare tokens first keeps the posting lists short (Bayardo et al., WWW 2007;
Xiao et al., WWW 2008; Vernica et al., SIGMOD 2010). The stages chain as::

    prefix_index -> candidate_pairs -> length_filter -> positional_filter -> dedupe_pairs

and :func:`~linkset.operators.similarity.verify_jaccard` scores the remaining pairs. To run the full
join, use :func:`~linkset.operators.similarity.similarity_join`, which prunes more aggressively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkset.functions.jaccard import Threshold, ThresholdLike
from linkset.operators.collection import SetCollection
from linkset.operators.ranking import with_row_positions
from linkset.operators.skew import skew_join, tiled_join
from linkset.scratch import materialize


def token_frequencies(sets: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null token, including duplicates: ``(token, freq)``."""
    tokens = sets.selectExpr("explode(tokens) AS token").filter("token IS NOT NULL")
    return tokens.groupBy("token").agg(F.expr("count(*) AS freq"))


def order_tokens(sets: DataFrame, freqs: DataFrame | None = None) -> DataFrame:
    """Return ``(rid, tokens)`` with each non-empty set sorted by frequency and then by token.

    ``freqs`` defaults to the frequencies in ``sets``. Tokens missing from it sort first.
    """
    entries = _with_frequencies(SetCollection.of(sets), sets, freqs)
    return entries.groupBy("rid").agg(
        F.expr("sort_array(collect_list(struct(freq, token))).token AS tokens")
    )


def prefix_index(
    sets: DataFrame, threshold: ThresholdLike, freqs: DataFrame | None = None
) -> DataFrame:
    """Index the first ``n - ceil(n * threshold) + 1`` tokens per set as ``(token, rid, n, pos)``.

    Tokens are ordered as in :func:`order_tokens`, and positions are zero-based.
    """
    min_overlap = Threshold.of(threshold).least_overlap("n")
    collection = SetCollection.of(sets)
    entries = _with_frequencies(collection, sets, freqs)
    ordered = with_row_positions(
        entries, ["rid"], ["freq", "token"], at_most=collection.largest
    )
    return ordered.filter(f"pos <= n - {min_overlap}").select(
        "token", "rid", "n", "pos"
    )


def candidate_pairs(index: DataFrame) -> DataFrame:
    """Self-join the index into ``(token, rid1, rid2, n1, n2, pos1, pos2)`` with ``rid1 < rid2``."""
    entries = materialize(index.select("token", "rid", "n", "pos"))
    left, right = (
        entries.toDF("token", f"rid{side}", f"n{side}", f"pos{side}") for side in "12"
    )
    pairs = tiled_join(left, right, ["token"]).filter("rid1 < rid2")
    return pairs.select("token", "rid1", "rid2", "n1", "n2", "pos1", "pos2")


def length_filter(candidates: DataFrame, threshold: ThresholdLike) -> DataFrame:
    """Keep candidates whose set sizes are close enough to meet the threshold."""
    return candidates.filter(Threshold.of(threshold).sizes_fit("n1", "n2"))


def positional_filter(candidates: DataFrame, threshold: ThresholdLike) -> DataFrame:
    """Keep candidates with enough tokens left, from the shared token on, to meet the threshold.

    A similar pair is only guaranteed to pass at its first shared token, so this filter must
    run before :func:`dedupe_pairs`.
    """
    min_overlap = Threshold.of(threshold).needed_overlap("n1", "n2")
    return candidates.filter(f"least(n1 - pos1, n2 - pos2) >= {min_overlap}")


def dedupe_pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct ``(rid1, rid2)`` pairs, however many tokens each pair matched on."""
    return candidates.select("rid1", "rid2").distinct()


def _with_frequencies(
    collection: SetCollection, sets: DataFrame, freqs: DataFrame | None
) -> DataFrame:
    token_freqs = (
        token_frequencies(sets) if freqs is None else freqs.select("token", "freq")
    )
    entries = collection.tokens("rid", "n")
    joined = skew_join(
        entries, token_freqs, ["token"], "left", at_most=collection.n_chunks
    )
    return joined.fillna(-1, ["freq"])
