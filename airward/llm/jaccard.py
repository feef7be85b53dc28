"""Exact Jaccard similarity self-join on word shingles, using the size-aware heavy-light method.

With shingles sorted by ascending frequency, two similar sets share two shingles within short prefixes.
This reduces the problem to an overlap join, following Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees" (2018): small sets enumerate the two-shingle subsets of their prefix, large sets
scan the inverted lists of their prefix, and the size boundary is chosen to minimise the total cost.

Additional optimisations:

- Documents with too many unshared shingles cannot reach the threshold and are pruned early.
- Identical sets are deduplicated. Sets of equal size that differ only in unshared shingles are merged too.
- Candidate pairs are never materialised. Inverted lists with the same leader set form a neighbourhood, which
  is split into blocks of bounded size. Each task returns a spanning forest of the links between two blocks.
- Near duplicates close to the centre of a large neighbourhood are compared with the centre rather than pairwise.

Shingles are compared by 64-bit hashes. No step introduces false negatives.
"""

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    first,
    flatten,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from airward.llm.components import find_connected_components
from airward.llm.frames import (
    doc_id,
    row_key,
    sanitize_utf8,
    with_struct_fields,
    with_group_aggregates,
)
from airward.llm.neighbourhoods import BLOCK_SHINGLES, SimilaritySearch
from airward.llm.shingles import Shingling
from airward.llm.tasks import make_text_udf
from airward.session import (
    Materializer,
    defaults,
    scratch_tables,
    materialize_as_parquet,
)

# Shuffling one signature costs about as much as scanning this many entries of an inverted list.
_SIGNATURE_COST = 64
_MAX_SIZE_BOUNDARY = 4096
# Each row holds a full text or set. By default Spark decodes 4,096 rows per batch into untracked, unspillable buffers.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def _count_unshared_shingles(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Return a per-doc_id `count` of shingles found in no other row. Duplicate ids are ambiguous and excluded."""
    probes_udf = make_text_udf(texts.sparkSession, shingling.probes, "array<bigint>")
    by_shingle = texts.select(
        "doc_id", explode(probes_udf("text")).alias("shingle")
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("count")
    ).where(col("count") == 1)
    duplicate_ids = texts.groupBy("doc_id").count().where(col("count") > 1)
    return (
        unshared_shingles.groupBy("doc_id")
        .count()
        .join(duplicate_ids, "doc_id", "left_anti")
    )


def _build_shingle_sets(docs: DataFrame, shingling: Shingling) -> DataFrame:
    """Return each row's key and set size, plus the shingle set and its digest for documents that may have a link."""
    texts = docs.select(doc_id(), sanitize_utf8())
    texts_with_counts = texts.join(
        _count_unshared_shingles(texts, shingling), "doc_id", "left"
    )
    describe_udf = make_text_udf(
        docs.sparkSession,
        shingling.describe,
        "size long, digest binary, shingles array<bigint>",
    )
    digest = when(isnotnull("doc_id"), col("digest")).alias("digest")
    return with_struct_fields(texts_with_counts, describe_udf("text", "count")).select(
        row_key(), "size", digest, "shingles"
    )


def _distinct_sets(documents: DataFrame, store: Materializer) -> DataFrame:
    """Deduplicate sets, adding the `first` document key, a `copies` count and a `set_id`, materialised to stay stable."""
    first_aggs = [first(name).alias(name) for name in ("size", "shingles")]
    sets = documents.groupBy("digest").agg(
        F.min("key").alias("first"), count("*").alias("copies"), *first_aggs
    )
    return store(sets.withColumn("set_id", monotonically_increasing_id()))


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach the threshold."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )


def _sort_shingles_by_frequency(
    sets: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Sort each set's `shared` shingles by ascending frequency, dropping sets below the minimum overlap.

    `reach` is the prefix length within which any similar set must overlap. The prefix's inverted lists are scanned
    together, so `scan_cost` is the length of the longest. `twins` is a grouping key for equivalent sets.
    """
    entries = sets.select(
        "set_id", "size", "copies", explode("shingles").alias("shingle")
    )
    frequencies = store(entries.groupBy("shingle").count().where(col("count") > 1))
    by_set = entries.join(frequencies, "shingle").groupBy("set_id", "size", "copies")
    sorted_sets = by_set.agg(
        sort_array(collect_list(struct("count", "shingle"))).alias("ordered")
    )
    shared_shingles = col("ordered.shingle")
    prefix_length = (size("ordered") - _min_overlap(threshold) + 1).cast("int")
    return sorted_sets.where(prefix_length > 0).select(
        "set_id",
        "size",
        "copies",
        shared_shingles.alias("shared"),
        prefix_length.alias("reach"),
        element_at("ordered.count", prefix_length).alias("scan_cost"),
        concat_ws(
            ":", "size", xxhash64(shared_shingles), xxhash64("size", shared_shingles)
        ).alias("twins"),
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Choose the maximum set size for subset enumeration, using costs estimated from `size`, `reach` and `scan_cost`."""
    prefix_length = col("reach").cast("double")
    cost_saving = col("scan_cost") + _SIGNATURE_COST * (
        prefix_length - prefix_length * (prefix_length + 1) / 2
    )
    savings_by_size = sorted(
        sets.where(col("size") <= _MAX_SIZE_BOUNDARY)
        .groupBy("size")
        .agg(F.sum(cost_saving))
        .collect()
    )
    sizes, savings = zip((0, 0.0), *savings_by_size)
    return max(zip(accumulate(savings), sizes))[1]


def _generate_signatures(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Generate each set's inverted index entries. A list is only needed if one of its sets probes it (`seeks`)."""
    is_small = col("size") <= boundary
    may_match_large = (
        col("size") * threshold.denominator >= (boundary + 1) * threshold.numerator
    )
    subsets = transform(
        F.slice("shared", 1, col("reach") + 1),
        lambda right, index: transform(
            F.slice("shared", 1, index), lambda left: xxhash64(left, right)
        ),
    )
    light_signatures = sets.where(is_small).select(
        "set_id", "reach", explode(flatten(subsets)), lit(True)
    )
    heavy_signatures = sets.where(may_match_large).select(
        "set_id", "reach", explode(F.slice("shared", 1, "reach")), ~is_small
    )
    return light_signatures.union(heavy_signatures).toDF(
        "set_id", "reach", "signature", "seeks"
    )


def _build_neighbourhoods(signatures: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per set and `leader` of its inverted lists, with the set's lower-id leaders in `earlier`.

    A list's leader is its set with the longest prefix, which is the most likely to also lead its members' other lists.
    """
    leader = F.max(struct("reach", "set_id"))["set_id"].alias("leader")
    list_leaders = signatures.groupBy("signature").agg(
        leader, ((count("*") > 1) & bool_or("seeks")).alias("matters")
    )
    signatures_with_leader = signatures.join(
        store(list_leaders.where("matters").select("signature", "leader")), "signature"
    )
    leaders_by_set = signatures_with_leader.groupBy("set_id").agg(
        sort_array(collect_set("leader")).alias("leaders")
    )
    members = leaders_by_set.select(
        "set_id", "leaders", posexplode("leaders").alias("place", "leader")
    )
    return members.select(
        "set_id", "leader", F.slice("leaders", 1, "place").alias("earlier")
    )


def _cluster_sets(
    sets: DataFrame, search: SimilaritySearch, boundary: int | None, store: Materializer
) -> DataFrame:
    """Cluster the distinct sets, returning each digest's `n_links` and `head`, the smallest key in its cluster."""
    threshold = search.shingling.threshold
    sorted_sets = store(_sort_shingles_by_frequency(sets, threshold, store))
    first_aggs = [
        first(name).alias(name) for name in ("size", "shared", "reach", "scan_cost")
    ]
    merge_aggs = [F.min("set_id").alias("set_id"), F.sum("copies").alias("copies")]
    merged_sets = store(sorted_sets.groupBy("twins").agg(*merge_aggs, *first_aggs))
    signatures = _generate_signatures(
        merged_sets,
        threshold,
        choose_size_boundary(merged_sets) if boundary is None else boundary,
    )
    links = store(
        search.links(merged_sets, _build_neighbourhoods(signatures, store), store)
    )
    roots = find_connected_components(
        links.where(col("root") < col("node")).select("node", "root"), store
    )

    overlap = size("shared").cast("long")
    meets_threshold = (
        overlap * threshold.denominator
        >= (2 * col("size") - overlap) * threshold.numerator
    )
    clique_size = when(meets_threshold, col("copies")).alias("together")
    nodes = merged_sets.select("twins", col("set_id").alias("node"), clique_size)
    nodes = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    nodes = nodes.where(isnotnull("together") | isnotnull("links")).join(
        roots, "node", "left"
    )
    linked_sets = sorted_sets.select("set_id", "twins").join(nodes, "twins")
    root = coalesce("root", "node", "set_id").alias("root")
    n_links = (coalesce("together", "copies") - 1 + coalesce("links", lit(0))).alias(
        "n_links"
    )
    clustered_sets = store(
        sets.join(linked_sets, "set_id", "left").select(
            "digest", "first", root, n_links
        )
    )
    return with_group_aggregates(
        clustered_sets, "root", [F.min("first").alias("head")], store
    )


def _cluster_documents(
    docs: DataFrame, search: SimilaritySearch, boundary: int | None, store: Materializer
) -> DataFrame:
    """Return each row's key, `n_shingles`, `n_links` and `head`, the smallest key in its cluster."""
    documents = store(_build_shingle_sets(docs, search.shingling))
    candidates = documents.where(isnotnull("digest"))
    singletons = documents.where(isnull("digest"))
    joined_df = candidates.join(
        _cluster_sets(_distinct_sets(candidates, store), search, boundary, store),
        "digest",
    )
    clustered_df = joined_df.select(
        "key", col("size").alias("n_shingles"), "head", "n_links"
    )
    return clustered_df.union(singletons.select("key", "size", "key", lit(0)))


def _build_shingling(shingle_words: int, threshold: float) -> Shingling:
    if shingle_words < 1 or not 0.5 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0.5 and at most 1"
        )
    return Shingling(shingle_words, Fraction(threshold).limit_denominator())


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. The result has one row per input row:

    - `doc_id`, and `n_shingles`, the size of its shingle set
    - `component_id`: the smallest doc_id in its connected component
    - `n_links`: the number of other rows it links to directly. If `count_links` is false, `is_linked` is
      returned instead, which avoids comparing near duplicates already known to be in the same cluster

    Texts that are null or have no words are never linked. Neither are rows with a null id, whose component is null.
    Links depend only on the text: duplicate rows are linked, and sharing an id has no effect.
    Other columns are ignored, and empty input produces empty output.
    `boundary` (cost-based by default) and `block_shingles` affect performance only, not the result.
    """
    search = SimilaritySearch(
        _build_shingling(shingle_words, threshold), block_shingles, count_links
    )
    component_id = col("head.doc_id").alias("component_id")
    links_col = (
        col("n_links") if count_links else (col("n_links") > 0).alias("is_linked")
    )
    with defaults(docs.sparkSession, _SMALL_BATCH_CONF), scratch_tables(
        docs.sparkSession
    ) as store:
        clustered_df = _cluster_documents(docs, search, boundary, store)
        return materialize_as_parquet(
            clustered_df.select("key.doc_id", "n_shingles", component_id, links_col)
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `similarity_classes` cluster, preserving all columns.

    Unlinked documents are always kept. Duplicate rows with an id and at least one word are reduced to one row.
    If several linked texts share the smallest id, the text hash breaks the tie.
    """
    search = SimilaritySearch(
        _build_shingling(shingle_words, threshold), count_links=False
    )
    flags = {"is_head": col("key") == col("head"), "is_linked": col("n_links") > 0}
    with defaults(docs.sparkSession, _SMALL_BATCH_CONF), scratch_tables(
        docs.sparkSession
    ) as store:
        clustered_df = (
            _cluster_documents(docs, search, None, store)
            .withColumns(flags)
            .select("key.doc_id", "key", *flags)
        )
        id_stats = clustered_df.groupBy("doc_id").agg(
            count("*").alias("rows"), *(bool_or(name).alias(name) for name in flags)
        )
        near_duplicate_ids = materialize_as_parquet(
            id_stats.where("is_linked AND (rows > 1 OR NOT is_head)").select(
                "doc_id", "is_head"
            )
        )
        retained_df = docs.join(
            near_duplicate_ids,
            docs["doc_id"] == near_duplicate_ids["doc_id"],
            "left_anti",
        )
        # The anti join on id resolves most rows. Texts are only re-read for repeated ids with rows to keep.
        ambiguous_ids = near_duplicate_ids.where("is_head")
        if ambiguous_ids.isEmpty():
            return retained_df
        representative_keys = materialize_as_parquet(
            clustered_df.where("is_head")
            .join(ambiguous_ids, "doc_id", "left_semi")
            .distinct()
        )
    representatives = docs.select(row_key(), struct("*").alias("document")).join(
        representative_keys, "key"
    )
    deduplicated_df = (
        representatives.where("is_linked")
        .dropDuplicates(["key"])
        .union(representatives.where("NOT is_linked"))
    )
    return retained_df.union(deduplicated_df.select("document.*"))
