"""Predefined corpus queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Each constant ending in ``_SQL`` is the DuckDB equivalent of the query above it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.llm.archive import archive_pages, parse_page_id, read_archive
from linkset.llm.extraction import extract_main_text
from linkset.llm.importance import importance_resample
from linkset.llm.language import train_language_model
from linkset.llm.mixing import SourceMix, cyclic_weights, mix_sources
from linkset.llm.near_duplicates import near_duplicate_groups
from linkset.llm.neighbours import nearest_neighbours
from linkset.llm.packing import pack_documents
from linkset.llm.passages import remove_repeated_passages
from linkset.llm.quality import MIN_SCORE, train_quality_model
from linkset.llm.secrets import SECRET_PATTERNS, scan_secrets
from linkset.llm.warc import warc_field
from linkset.operators.skew import repartition_to_cores
from linkset.scratch import scratch_path

#: Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Mix sources by :data:`SOURCE_WEIGHTS`, targeting the corpus word count, in up to 3 epochs."""
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of the matches and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_length = docs.select(
        "doc_id", "text", F.length("text").alias("length_before")
    )
    return remove_repeated_passages(docs_with_length).selectExpr(
        "doc_id",
        "bigint(size(passages)) AS n_passages",
        "bigint(coalesce(length_before - length(text), 0)) AS removed_chars",
        "passages",
        "text",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by word-bigram Jaccard similarity (>= 0.8) and flag the ones to keep."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=2, threshold=0.8
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', pair[1], pair[2]) AS shingle
    FROM (SELECT doc_id, unnest(list_zip(w[1:greatest(len(w) - 1, 1)], w[2:])) AS pair FROM words)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the WARC records back and return their metadata."""
    path = scratch_path(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        parse_page_id(warc_field("WARC-Record-ID")).alias("page_id"),
        F.length("content").cast("long").alias("payload_bytes"),
        F.sha2("content", 256).alias("payload_digest"),
        warc_field("WARC-Type").alias("record_type"),
        parse_page_id(warc_field("WARC-Refers-To")).alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 100 AND page_id > first_id, first_id, NULL) AS refers_to
FROM payloads
"""


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document by :func:`build_standard_mix`, with the source's target."""
    report = build_standard_mix(read_table(spark, data_dir, "documents")).report()
    return report.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance_resample(docs, target, share=0.1, min_words=20, seed=2024)


RESAMPLED_DOCUMENTS_SQL = r"""
WITH
texts AS (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark),
words AS MATERIALIZED (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts),
-- CRC-32 bit by bit, the lowest of each byte first. 3988292384 is its reversed polynomial.
buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || [get_bit(bits, xor(i, 7)::INT)::BIGINT FOR i IN range(bit_length(bits))],
        lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384))) % 10000 AS bucket
    FROM (SELECT DISTINCT word, encode(word)::BIT AS bits FROM words)),
features AS MATERIALIZED (FROM words JOIN buckets USING (word)),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count(doc_id) AS s, count(*) - s AS t FROM features GROUP BY 1)),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN (FROM features JOIN gains USING (bucket)) USING (doc_id) GROUP BY 1),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= count(*) OVER () // 10)
FROM scored LEFT JOIN drawn USING (doc_id)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~held_out))
    predictions = model.identify(repartition_to_cores(docs.select("doc_id", "text")))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
