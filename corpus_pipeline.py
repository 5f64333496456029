"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)`` and processes the full output of the
previous stage. All stages except the last preserve the input columns. Every stage accepts an empty
DataFrame, nulls in any column, duplicate rows, and extra columns with arbitrary names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkset.llm import (
    drop_near_duplicates,
    pack_documents,
    redact_secrets,
    train_quality_model,
)
from linkset.llm.queries import read_table, build_standard_mix, tokenizer_path
from linkset.scratch import release, stage


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``data_dir``.

    Null text is scored as an empty string. If there are no labelled documents, no rows are dropped.
    """
    training_tables = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(*training_tables).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Exact duplicate rows are reduced to one. Documents with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``, preserving rows and nulls."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample rows (at most 3x) to match the target weight of each source.

    Null is treated as a separate source, and duplicate rows are kept or dropped together.
    """
    return build_standard_mix(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its chunks into 2048-token sequences.

    Null or empty text produces a single end-of-text token.
    """
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor never triggers recomputation of an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
