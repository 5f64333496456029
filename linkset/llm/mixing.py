"""Mix the sources of a corpus to target weights by weighted fair queueing, in plain Spark SQL.

Each source is a queue of documents, randomly reordered for every epoch. A document's virtual finish
time is its source's cumulative word count up to and including it, divided by the source's share of
the mix (Demers, Keshav and Shenker, SIGCOMM 1989). Sorting by finish time interleaves the queues so
that every contiguous range has the target proportions. The result is truncated at the word budget.

Only ids and sizes are sorted, and range partitioning spreads a large source over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkset.functions.values import is_finite
from linkset.llm.frames import with_running_total, word_count
from linkset.operators.skew import HotKeys
from linkset.scratch import measure, stage


@dataclass(frozen=True)
class SourceMix:
    """The result of :func:`mix_sources`."""

    #: ``(doc_id, source, epoch, size, n_rows, finish, position)`` per selected document and epoch.
    #: ``position`` is the inclusive running word count of the mix and defines the training order.
    schedule: DataFrame
    _sizes: DataFrame
    _queues: DataFrame
    _hot: HotKeys
    _seed: int

    def report(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, copies, taken)`` per input row."""
        return self._with_copies(self._sizes).selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "size * copies AS taken",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` with all their columns, once for each time they are selected."""
        keyed_rows = docs.select(
            F.struct("*").alias("row"), _source_join_key(), _document_hash()
        )
        explode_copies = F.explode(F.array_repeat(F.lit(True), "copies"))
        return (
            self._with_copies(keyed_rows).select("row", explode_copies).select("row.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        """Add ``copies``, the number of times each row is selected.

        The mix selects a prefix of each queue, so its last selected entry is the cutoff for all rows.
        """
        cutoff = F.col("last")
        is_in_last_epoch = _shuffle_key(self._seed, cutoff["epoch"]) <= cutoff["draw"]
        copies = F.zeroifnull(cutoff["epoch"] + is_in_last_epoch.cast("int"))
        return self._hot.join(df, self._queues).withColumn("copies", copies)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> SourceMix:
    """Mix ``docs(doc_id, source, text)`` according to ``weights(source, weight)``.

    The budget is ``share`` times the total word count and is allocated by weight. Each source's
    target is capped at ``max_epochs`` times its word count; the excess is redistributed by weight,
    or dropped if all sources are capped. Documents are never split and are selected at most
    ``max_epochs`` times. The mix never exceeds the budget, and every source ends within one
    document of its target. The result depends only on the rows and ``seed``.

    Null is a valid source, and a null text has zero words. A source with no words or no positive,
    finite weight contributes nothing; multiple weights for one source are summed. Rows with the
    same id, source and text (compared null-safely) are scheduled as one document. Ties in finish
    time are broken by source. Other columns are ignored, regardless of their names.
    """
    if not share >= 0 or max_epochs < 1:
        raise ValueError("share must not be negative and max_epochs must be at least 1")
    size = word_count("text").alias("size")
    sizes, totals = measure(
        docs.select("doc_id", "source", _source_join_key(), _document_hash(), size),
        stage,
        n_rows="count(*)",
        words="coalesce(sum(size), 0)",
    )
    budget = share * totals["words"]
    queues = _compute_source_targets(sizes, weights, budget, max_epochs)
    hot_keys = HotKeys.find(
        queues, ["queue"], count="n_documents", at_most=totals["n_rows"]
    )

    distinct_docs = sizes.groupBy(*sizes.columns).agg(F.count("*").alias("n_rows"))
    entries = (
        hot_keys.join(distinct_docs, queues.filter("target > 0"))
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int(ceil(target / source_size)) - 1))")
        )
        .withColumn("draw", _shuffle_key(seed, F.col("epoch")))
        .select("doc_id", "source", "size", "n_rows", "target", "epoch", "draw")
    )
    n_words = F.expr("size * n_rows")
    candidates = (
        with_running_total(entries, "served", n_words, ["epoch", "draw"], by=["source"])
        .filter(F.col("served") - n_words < F.col("target"))
        .withColumn("finish", F.col("served") / F.col("target") * budget)
    )
    ordered = with_running_total(
        candidates, "position", n_words, ["finish", "source", "epoch", "draw"]
    )
    selected = ordered.filter(F.col("position") <= budget)
    cutoffs = selected.groupBy(_source_join_key()).agg(
        F.max(F.struct("epoch", "draw")).alias("last")
    )
    schedule = selected.select(
        "doc_id", "source", "epoch", "size", "n_rows", "finish", "position"
    )
    return SourceMix(
        schedule, sizes, stage(queues.join(cutoffs, "queue", "left")), hot_keys, seed
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("is_null")).distinct()
    ranked = with_running_total(sources, "rank", F.lit(1), ["is_null", "source"])
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([*map(float, cycle)]), cycle_index).alias("weight")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling and return ``(queue, n_documents, source_size, target)``.

    Each iteration caps at least one more source until the allocation converges.
    """
    valid_weights = weights.filter((F.col("weight") > 0) & is_finite("weight"))
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.expr("double(sum(weight)) AS weight")
    )
    sources = stage(
        sizes.groupBy("queue")
        .agg(F.count("*").alias("n_documents"), F.sum("size").alias("source_size"))
        .join(source_weights, "queue", "left")
        .fillna(0.0, ["weight"])
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = (budget - capped_words) / uncapped_weight


def _source_join_key() -> Column:
    """Wrap ``source`` in an array to make a null-safe join key."""
    return F.array("source").alias("queue")


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("identity")


def _shuffle_key(seed: int, epoch: Column) -> Column:
    """Return the pseudorandom sort key of a document within its queue for the given epoch."""
    return F.xxhash64(F.lit(seed), epoch, "identity")
