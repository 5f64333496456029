"""Set-similarity queries over tagged photos, documents, shopping baskets and neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.functions.values import join_array
from linkset.jobs.pairs import SimilarPairStore, diff_pairs
from linkset.operators import duplicates, prefixes, similarity
from linkset.operators.skew import repartition_to_cores
from linkset.plans import sql
from linkset.scratch import materialize, scratch_path
from linkset.sources.tables import load_table

#: Minimum Jaccard similarity for two sets to count as near-duplicates.
NEAR_DUPLICATE_THRESHOLD = 0.85
#: Minimum Jaccard similarity for two sets to count as related.
RELATED_THRESHOLD = 0.5
#: Regex used to tokenize documents into words.
WORD_PATTERN = "[A-Za-z0-9]+"

_TAGS_SQL = sql.members("tag_sets")
_UPLOADS_SQL = sql.members("set_arrivals", "arrival_id")
_UPLOADED_RECORDS_SQL = "(SELECT DISTINCT arrival_id, rid AS record FROM set_arrivals)"


def _load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tag_sets")


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tag. These frequencies define the global token order."""
    return prefixes.token_frequencies(_load_tags(spark, data_dir))


TOKEN_FREQUENCIES_SQL = """
    SELECT token, count(*) AS freq FROM (SELECT unnest(tokens) AS token FROM tag_sets)
    WHERE token IS NOT NULL GROUP BY token"""


def order_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each upload's tags by ascending frequency in the stored collection."""
    uploads = load_table(spark, data_dir, "set_arrivals")
    sets = uploads.selectExpr("struct(arrival_id, rid) AS rid", "tokens")
    ordered = prefixes.order_tokens(sets, token_frequencies(spark, data_dir))
    return ordered.select("rid.*", join_array("tokens", " ").alias("tokens"))


ORDER_TOKENS_SQL = f"""
    SELECT arrival_id, record AS rid,
           string_agg(token, ' ' ORDER BY ifnull(freq, -1), token) AS tokens
    FROM {_UPLOADS_SQL} LEFT JOIN ({TOKEN_FREQUENCIES_SQL}) USING (token)
    JOIN {_UPLOADED_RECORDS_SQL} ON arrival_id = rid GROUP BY arrival_id, record"""


def prefix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index on enough of each set's rarest tags for near-duplicates to overlap."""
    return prefixes.prefix_index(_load_tags(spark, data_dir), NEAR_DUPLICATE_THRESHOLD)


PREFIX_INDEX_SQL = f"""
    SELECT token, rid, count(*) OVER (PARTITION BY rid) AS n,
           row_number() OVER (PARTITION BY rid ORDER BY freq, token) - 1 AS pos
    FROM {_TAGS_SQL} JOIN ({TOKEN_FREQUENCIES_SQL}) USING (token) QUALIFY 20 * (n - pos) >= 17 * n"""


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs that share an indexed tag, with one row per shared tag."""
    return prefixes.candidate_pairs(prefix_index(spark, data_dir))


CANDIDATE_PAIRS_SQL = f"""
    WITH entries AS MATERIALIZED ({PREFIX_INDEX_SQL})
    SELECT token, a.rid AS rid1, b.rid AS rid2, a.n AS n1, b.n AS n2, a.pos AS pos1, b.pos AS pos2
    FROM entries a JOIN entries b USING (token) WHERE a.rid < b.rid"""


def length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep candidate pairs whose set sizes are close enough for them to be near-duplicates."""
    return prefixes.length_filter(
        candidate_pairs(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


LENGTH_FILTER_SQL = f"""
    SELECT * FROM ({CANDIDATE_PAIRS_SQL}) WHERE 20 * least(n1, n2) >= 17 * greatest(n1, n2)"""


def positional_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep candidate pairs with enough remaining tags to reach the near-duplicate threshold."""
    return prefixes.positional_filter(
        candidate_pairs(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


POSITIONAL_FILTER_SQL = f"""
    SELECT * FROM ({CANDIDATE_PAIRS_SQL})
    WHERE 37 * least(n1 - pos1, n2 - pos2) >= 17 * (n1 + n2)"""


def dedupe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the filtered candidate pairs before scoring."""
    return prefixes.dedupe_pairs(positional_filter(spark, data_dir))


DEDUPE_PAIRS_SQL = f"SELECT DISTINCT rid1, rid2 FROM ({POSITIONAL_FILTER_SQL})"


def verify_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in ``pair_reviews`` whose similarity meets ``RELATED_THRESHOLD``."""
    candidates = load_table(spark, data_dir, "pair_reviews")
    return similarity.verify_jaccard(
        candidates, _load_tags(spark, data_dir), RELATED_THRESHOLD
    )


VERIFY_JACCARD_SQL = f"""
    SELECT * FROM ({sql.similar_pairs(_TAGS_SQL, 50)}) SEMI JOIN (
        SELECT least(rid1, rid2) AS rid1, greatest(rid1, rid2) AS rid2 FROM pair_reviews)
    USING (rid1, rid2)"""


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of near-duplicate records."""
    return similarity.similarity_join(
        _load_tags(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


SIMILARITY_JOIN_SQL = sql.similar_pairs(_TAGS_SQL, 85)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate document pairs, tokenized into runs of ASCII letters and digits."""
    documents = repartition_to_cores(load_table(spark, data_dir, "documents"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    sets = materialize(documents.select("doc_id", words).toDF("rid", "tokens"))
    return similarity.similarity_join(sets, NEAR_DUPLICATE_THRESHOLD)


SIMILAR_DOCUMENTS_SQL = sql.similar_pairs(
    sql.members(
        f"(SELECT *, regexp_extract_all(text, '{WORD_PATTERN}') tokens FROM documents)",
        "doc_id",
    ),
    85,
)


def similar_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of orders whose product sets meet ``RELATED_THRESHOLD``."""
    items = load_table(spark, data_dir, "lineitem")
    baskets = items.selectExpr("l_orderkey AS rid", "array(l_partkey) AS tokens")
    return similarity.similarity_join(baskets, RELATED_THRESHOLD)


SIMILAR_BASKETS_SQL = sql.similar_pairs(
    sql.members(
        "(SELECT l_orderkey, [l_partkey] AS tokens FROM lineitem)", "l_orderkey"
    ),
    50,
)


def related_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of tags that occur on similar sets of records, at least five per tag."""
    return similarity.related_tokens(
        _load_tags(spark, data_dir), RELATED_THRESHOLD, min_records=5
    )


_MIN_SIZE_PAIR_CONDITION = "a.rid < b.rid AND a.n >= 5 AND b.n >= 5"

RELATED_TOKENS_SQL = f"""
    WITH records AS MATERIALIZED (SELECT token AS rid, rid AS token FROM {_TAGS_SQL})
    SELECT rid1 AS token1, rid2 AS token2, n_shared AS n_both, similarity
    FROM {sql.overlapping_pairs("records", "records", 50, _MIN_SIZE_PAIR_CONDITION)}"""


def similar_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of nodes with similar sets of successors, at least five per node."""
    edges = load_table(spark, data_dir, "graph_edges")
    return similarity.similar_nodes(edges, RELATED_THRESHOLD, min_links=5)


SIMILAR_NODES_SQL = f"""
    WITH successors AS (SELECT DISTINCT src AS rid, dst AS token FROM graph_edges WHERE src <> dst)
    SELECT rid1 AS node1, rid2 AS node2, n_shared, similarity
    FROM {sql.overlapping_pairs("successors", "successors", 50, _MIN_SIZE_PAIR_CONDITION)}"""


def contained_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs where a set of at least three tags is a proper subset of another set."""
    return similarity.contained_sets(_load_tags(spark, data_dir), min_size=3)


CONTAINED_SETS_SQL = f"""
    SELECT rid1 AS inner_rid, rid2 AS outer_rid, n1 AS n_inner, n2 AS n_outer
    FROM {sql.overlapping_pairs(_TAGS_SQL, _TAGS_SQL, 0, "a.n >= 3 AND a.n < b.n")} WHERE n_shared = n1"""


def identical_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record to the canonical record among those with an identical tag set."""
    return duplicates.identical_sets(_load_tags(spark, data_dir))


IDENTICAL_SETS_SQL = f"""
    SELECT rid, min(rid) OVER same AS kept_rid, count(*) OVER same AS n_copies
    FROM (SELECT rid, list(token ORDER BY token) AS tokens FROM {_TAGS_SQL} GROUP BY rid)
    WINDOW same AS (PARTITION BY tokens)"""


def similar_set_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into the connected components of the near-duplicate graph."""
    return duplicates.similar_set_groups(
        _load_tags(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


SIMILAR_SET_GROUPS_SQL = f"""
    WITH links AS (SELECT rid1 AS src, rid2 AS dst FROM ({SIMILARITY_JOIN_SQL})),
    records AS (SELECT DISTINCT rid AS node FROM {_TAGS_SQL})
    SELECT node AS rid, component AS group_rid, n_nodes AS group_size
    FROM {sql.components("links", "records")}"""


def top_similar_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's top five matches among those that meet ``RELATED_THRESHOLD``."""
    return duplicates.top_similar_sets(
        _load_tags(spark, data_dir), RELATED_THRESHOLD, k=5
    )


TOP_SIMILAR_SETS_SQL = f"""
    SELECT rid1 AS rid,
           row_number() OVER (PARTITION BY rid1 ORDER BY similarity DESC, rid2) AS match_no,
           rid2 AS match_rid, similarity
    FROM {sql.overlapping_pairs(_TAGS_SQL, _TAGS_SQL, 50, "a.rid <> b.rid")} QUALIFY match_no <= 5"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and records a similarity join matches at thresholds from 50% to 100%."""
    return duplicates.threshold_sweep(_load_tags(spark, data_dir), range(50, 101, 5))


THRESHOLD_SWEEP_SQL = f"""
    SELECT threshold_pct, count(rid) // 2 AS n_pairs, count(DISTINCT rid) AS n_records
    FROM range(50, 101, 5) t(threshold_pct) LEFT JOIN (
        SELECT *, unnest([rid1, rid2]) AS rid
        FROM {sql.overlapping_pairs(_TAGS_SQL, _TAGS_SQL, 50, "a.rid < b.rid")})
    ON 100 * n_shared >= threshold_pct * (n1 + n2 - n_shared) GROUP BY threshold_pct"""


def best_match_for_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's most similar stored record, excluding self-matches."""
    uploads = load_table(spark, data_dir, "set_arrivals")
    return duplicates.best_matches(
        uploads, _load_tags(spark, data_dir), RELATED_THRESHOLD
    )


BEST_MATCH_FOR_ARRIVALS_SQL = f"""
    SELECT arrival_id, first(rid2 ORDER BY similarity DESC, rid2) AS match_rid,
           max(similarity) AS similarity, count(rid2) AS n_matches
    FROM {_UPLOADED_RECORDS_SQL} LEFT JOIN {sql.overlapping_pairs(_UPLOADS_SQL, _TAGS_SQL, 50)}
    ON rid1 = arrival_id AND rid2 <> record GROUP BY arrival_id"""


def refresh_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store near-duplicate pairs, upsert the uploads and mark each pair added, removed or kept."""
    store = SimilarPairStore.create(
        scratch_path(spark, "pairs"),
        _load_tags(spark, data_dir),
        NEAR_DUPLICATE_THRESHOLD,
    )
    old_pairs = store.pairs()
    store.upsert(load_table(spark, data_dir, "set_arrivals"))
    return diff_pairs(old_pairs, store.pairs())


REFRESH_SIMILAR_PAIRS_SQL = f"""
    WITH updated AS (
        FROM tag_sets ANTI JOIN set_arrivals USING (rid)
        UNION ALL SELECT rid, tokens FROM set_arrivals
        QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY rid))
    SELECT rid1, rid2,
           CASE WHEN a.similarity IS NULL THEN 'added' WHEN b.similarity IS NULL THEN 'removed'
                ELSE 'kept' END AS status,
           coalesce(b.similarity, a.similarity) AS similarity
    FROM ({SIMILARITY_JOIN_SQL}) a
    FULL JOIN ({sql.similar_pairs(sql.members("updated"), 85)}) b USING (rid1, rid2)"""
