"""An exact Jaccard join on word shingles, prefix-filtered under multiple global orderings (Rong et al., TKDE 2013).

Two sets with enough overlap must share a prefix token under any token ordering. Candidates come from an inverted index
of the prefixes under the rarest-first ordering, must also share a prefix token under each of several random orderings,
and only then have their full sets compared. The filters produce no false negatives.

A document's set contains its distinct shingles of `width` words, split on ASCII whitespace with A-Z lowercased and
compared by 64-bit hash. A shorter text is one shingle. A null or blank text has an empty set and matches nothing.
Texts are never truncated. Rows with a null `doc_id` are dropped, duplicate ids keep their greatest text, other columns
are ignored, and empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    col,
    count,
    expr,
    posexplode,
    size,
    struct,
)

from closebook.llm.clusters import connected_components, with_component_label
from closebook.llm.shingles import build_ordered_sets
from closebook.llm.staging import (
    Stage,
    deduplicate_documents,
    deduplicate_by_id,
    staging,
)
from closebook.llm.words import select_id_and_text
from closebook.operators.joins import join_skewed
from closebook.storage.scratch import materialize


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, orders: int = 3
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its connected component.

    Documents are linked if their Jaccard similarity is at least `percent` percent. A large group of near-duplicates is
    never expanded into all pairs. Each set is first compared with one hub set that shares a prefix token; after that,
    only candidates that are not yet connected are verified.
    """
    with staging(docs.sparkSession) as stage:
        sizes, sets, duplicates = _deduplicate_shingle_sets(
            docs, width, percent, orders, stage
        )
        postings = _prefix_postings(sets, percent)
        hub_links = _verify_candidates(_hub_candidates(postings), sets, percent, orders)
        labels = connected_components(hub_links.select("a", "b"), stage)
        shared_postings = stage(
            _multi_label_postings(
                with_component_label(postings, "doc_id", labels, "label")
            )
        )
        remaining_links = _verify_candidates(
            _unconnected_candidates(shared_postings), sets, percent, orders
        )
        labels = connected_components(
            labels.union(remaining_links.select("a", "b")).union(duplicates), stage
        )
        return materialize(
            with_component_label(
                sizes.toDF("doc_id", "n_shingles"), "doc_id", labels, "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, orders: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    unique_docs = deduplicate_documents(docs)
    canonical = group_near_duplicates(docs, width, percent, orders).filter(
        "doc_id = component_id"
    )
    # Use a shuffle hash join: the ids grow with the corpus and must not be broadcast, and it avoids sorting full texts.
    return unique_docs.join(
        canonical.hint("shuffle_hash"),
        unique_docs["doc_id"] == canonical["doc_id"],
        "left_semi",
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75, orders: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return all links `(a, b, similarity)` between distinct sets, and `(doc_id, original)` for duplicate sets."""
    with staging(docs.sparkSession) as stage:
        _, sets, duplicates = _deduplicate_shingle_sets(
            docs, width, percent, orders, stage
        )
        postings = stage(
            _multi_label_postings(
                _prefix_postings(sets, percent).withColumn("label", col("doc_id"))
            )
        )
        return materialize(
            _verify_candidates(_unconnected_candidates(postings), sets, percent, orders)
        ), materialize(duplicates)


def _deduplicate_shingle_sets(
    docs: DataFrame, width: int, percent: int, orders: int, stage: Stage
) -> tuple[DataFrame, ...]:
    if width < 1 or orders < 1 or not 0 < percent <= 100:
        raise ValueError("width and orders must be positive, and percent from 1 to 100")
    sizes, sets = build_ordered_sets(
        deduplicate_by_id(select_id_and_text(docs)), width, percent, orders, stage
    )
    originals = sets.groupBy("digest").agg(F.min("doc_id").alias("original"))
    duplicates = (
        join_skewed(sets, originals, ["digest"])
        .filter("doc_id != original")
        .select("doc_id", "original")
    )
    return (
        sizes,
        stage(sets.join(originals.select(col("original").alias("doc_id")), "doc_id")),
        duplicates,
    )


def _prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return one posting per prefix token. `reach` is the maximum size of a matching set sharing no earlier token."""
    prefix = expr(
        f"slice(tokens, 1, size(tokens) - ({percent} * size + 99) div 100 + 1)"
    )
    max_match_size = expr(f"(n_tokens - pos) * {100 + percent}L div {percent} - size")
    postings = sets.select(
        "doc_id", "size", size("tokens").alias("n_tokens"), posexplode(prefix)
    )
    return postings.select(
        col("col").alias("token"), "doc_id", "size", max_match_size.alias("reach")
    )


def _positional_filter() -> Column:
    return expr("other.size <= reach AND size <= other.reach")


def _hub_candidates(postings: DataFrame) -> DataFrame:
    """Pair each set with at most one hub: of those sharing its most frequent token, the one with fewest rarer tokens."""
    hub_key = struct(expr("size - reach AS oddness"), "doc_id", "size", "reach")
    hubs = postings.groupBy("token").agg(
        count("*").alias("holders"), F.min(hub_key).alias("other")
    )
    candidates = join_skewed(postings, hubs.filter("holders > 1"), ["token"])
    candidates = candidates.filter(_positional_filter()).filter(
        "doc_id != other.doc_id"
    )
    best_hub_id = F.min(struct(-col("holders"), "other"))["other"]["doc_id"]
    return candidates.groupBy(col("doc_id").alias("a")).agg(best_hub_id.alias("b"))


def _multi_label_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of tokens shared by multiple labels, adding each token's most common label as `majority`."""
    label_counts = postings.groupBy("token", "label").count()
    majority_label = F.max(struct("count", "label"))["label"]
    token_stats = label_counts.groupBy("token").agg(
        count("*").alias("labels"), majority_label.alias("majority")
    )
    return join_skewed(
        postings, token_stats.filter("labels > 1").drop("labels"), ["token"]
    )


def _unconnected_candidates(postings: DataFrame) -> DataFrame:
    """Return candidate pairs with different labels. Postings with a token's majority label are never self-joined.

    The other postings are first joined to the token's distinct `(size, reach)` values, so the positional filter can
    rule out a large group without joining to each of its members.
    """
    members = postings.selectExpr(
        "token", "struct(size, reach) AS other", "struct(doc_id, label) AS partner"
    )
    size_bounds = members.select("token", "other").distinct()
    compatible = join_skewed(
        postings.filter("label != majority"), size_bounds, ["token"]
    ).filter(_positional_filter())
    pairs = join_skewed(compatible, members, ["token", "other"])
    pairs = pairs.filter("partner.label = majority OR partner.label < label")
    return pairs.selectExpr(
        "least(doc_id, partner.doc_id) AS a", "greatest(doc_id, partner.doc_id) AS b"
    ).distinct()


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, percent: int, orders: int
) -> DataFrame:
    """Apply the prefix filters of the remaining orderings, then keep the pairs that meet the Jaccard threshold."""
    filtered = _with_both_sets(
        pairs, sets, struct("size", size("tokens").alias("n_tokens"), "prefixes")
    )
    min_overlap = (
        f"(({percent} * (x.size + y.size) + {99 + percent}) div {100 + percent})"
    )
    for order in range(orders - 1):
        prefixes = (
            f"slice({side}.prefixes[{order}], 1, greatest({side}.n_tokens - {min_overlap} + 1, 0))"
            for side in "xy"
        )
        filtered = filtered.filter(arrays_overlap(*map(expr, prefixes)))
    with_tokens = _with_both_sets(
        filtered.select("a", "b"), sets, struct("size", "tokens")
    )
    overlap = size(array_intersect("x.tokens", "y.tokens")).alias("common")
    with_overlap = with_tokens.select("a", "b", overlap, expr("x.size + y.size AS n"))
    links = with_overlap.filter(f"common * {100 + percent}L >= n * {percent}")
    return links.selectExpr("a", "b", "common / (n - common) AS similarity")


def _with_both_sets(pairs: DataFrame, sets: DataFrame, fields: Column) -> DataFrame:
    lookup = sets.select("doc_id", fields)
    return join_skewed(
        join_skewed(pairs, lookup.toDF("a", "x"), ["a"]), lookup.toDF("b", "y"), ["b"]
    )
