"""An exact self-join of documents by the Jaccard similarity of their word n-grams.

Each document is represented by its set of distinct ``width``-word n-grams, after lowercasing A-Z
and splitting on ASCII whitespace. A shorter text yields one n-gram. A null or blank text yields the
empty set, which matches nothing. N-grams are compared by hash.

With every set sorted rarest first, two similar sets must share an n-gram in their short prefixes.
Joining individual documents on those n-grams would emit every pair in a large near-duplicate group
many times. Instead, sets are deduplicated and grouped into blocks of bounded size, with near
duplicates usually in the same block. Blocks are joined on their prefix n-grams using the length and
positional filters. Each block and each candidate block pair forms a tile, within which the sets are
joined and filtered in the same way. A pair of sets belongs to one tile, so it is verified once.
Block assignment affects only performance, never the result.

Counting links requires every tile, but finding groups does not. ``find_group_leaders`` first
connects the sets of each large group along a tree of its blocks. Each resulting large component
(a ``family``) is then joined only with sets outside it.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.errors import ConfigError
from tillhouse.llm.batches import Batches, flatten_to_numpy, lengths, map_batches
from tillhouse.llm.documents import key_by_document
from tillhouse.llm.pair_filters import Tile
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import Lookup, salted_join
from tillhouse.sources.scratch import materialize

BLOCK_SETS = 256
BLOCK_TOKENS = 2**18


def find_similarity_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(document, n_shingles, leader, n_links)`` for every input row.

    Two rows are linked if their similarity is at least ``threshold``, which includes duplicate rows
    with non-blank text. ``leader`` is the document with the smallest doc_id in the row's connected
    component, possibly the row itself. Null IDs sort last, and ties are broken by a hash of the
    text. Empty input produces empty output.
    """
    ratio = _validate_and_convert_threshold(width, threshold)
    sets = build_shingle_sets(docs, width, ratio)
    return _assign_groups(
        sets, _compute_links(_build_candidate_tiles(sets, ratio), ratio)
    )


def find_group_leaders(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(document, leader)`` for every row, exactly as in ``find_similarity_groups``.

    Sets already known to be connected are not compared, so the cost of a large near-duplicate
    group is linear in its size rather than quadratic.
    """
    ratio = _validate_and_convert_threshold(width, threshold)
    sets = build_shingle_sets(docs, width, ratio)
    members = _assign_blocks(sets)
    tree_members = members.filter(col("parent").isNotNull())
    tree_edges = tree_members.filter("block != parent").select(
        "block", col("parent").alias("other")
    )
    tree_links = _compute_links(_tiles(tree_members, tree_edges.distinct()), ratio)

    with_family = Lookup(_find_oversized_components(tree_links), "set_key").join(
        tree_members, "left"
    )
    regrouped = (
        _assign_blocks(
            with_family.withColumn("anchor", coalesce("family", "anchor")), "family"
        )
        .unionByName(members.filter(col("parent").isNull()), allowMissingColumns=True)
        .withColumn("family", coalesce("family", "block"))
    )
    remaining_links = _compute_links(
        _tiles(regrouped, _find_cross_family_block_pairs(regrouped, ratio)), ratio
    )
    return _assign_groups(sets, tree_links.unionByName(remaining_links)).select(
        "document", "leader"
    )


def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets and the mapping from documents to sets.

    The first DataFrame is ``(set_key, other_key, jaccard)``, with one row per pair. The second is
    ``(document, set_key)``. Unlike the output of ``find_similarity_groups``, the first grows
    quadratically with group size.
    """
    ratio = _validate_and_convert_threshold(width, threshold)
    sets = build_shingle_sets(docs, width, ratio)
    schema = "set_key binary, other_key binary, jaccard double"
    pairs = map_batches(
        _build_candidate_tiles(sets, ratio),
        partial(_emit_all_links, threshold=ratio),
        schema,
    )
    return pairs, sets.select("document", "set_key")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unmodified row per group leader. Each document without words is kept once."""
    non_leaders = find_group_leaders(docs, width, threshold).filter(
        col("document") != col("leader")
    )
    near_duplicates = materialize(non_leaders.distinct(), "followers")
    # Spark prunes all but the first row per document before the shuffle.
    dedup_window = Window.partitionBy("document").orderBy(
        to_json(col("row").dropFields("text"))
    )
    unique_docs = (
        key_by_document(docs)
        .withColumn("nth", row_number().over(dedup_window))
        .filter("nth = 1")
    )
    # An anti join would be pushed below the window, shuffling the texts once for each operator.
    flagged = unique_docs.join(near_duplicates.hint("merge"), "document", "left")
    return flagged.filter(col("leader").isNull()).select("row.*")


def _validate_and_convert_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0.001 <= threshold <= 1:
        raise ConfigError(
            "n-grams need a word, and the threshold must be from 0.001 to 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _assign_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    components = _find_components(links)
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("linked").alias("linked"))
        .join(components, "node")
    )

    min_document = F.min(
        struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    )
    set_stats = materialize(
        sets.filter(col("anchor").isNotNull())
        .groupBy("set_key")
        .agg(count("*").alias("copies"), min_document.alias("least"))
        .join(link_counts.withColumnRenamed("node", "set_key"), "set_key", "left")
        .select(
            "set_key",
            "least",
            coalesce("component", "set_key").alias("component"),
            (col("copies") - 1 + coalesce("linked", lit(0))).alias("n_links"),
        ),
        "classes",
    )
    leaders = set_stats.groupBy("component").agg(
        F.min("least")["document"].alias("leader")
    )
    set_leaders = salted_join(set_stats.drop("least"), leaders, ["component"], "inner")
    return salted_join(
        sets.drop("tokens", "anchor"), set_leaders, ["set_key"], "left"
    ).select(
        "document",
        "n_shingles",
        coalesce("leader", "document").alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.filter("node != other").select("node", "other"))


def _find_oversized_components(links: DataFrame) -> DataFrame:
    """Return ``(set_key, family)`` for sets in components with more than ``BLOCK_SETS`` sets."""
    components = _find_components(links)
    oversized = (
        components.groupBy("component").count().filter(col("count") > BLOCK_SETS)
    )
    return (
        Lookup(oversized, "component")
        .join(components, "left_semi")
        .select(col("node").alias("set_key"), xxhash64("component").alias("family"))
    )


def _compute_links(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    emit_links = partial(_emit_spanning_links, threshold=threshold)
    links = map_batches(tiles, emit_links, "node binary, other binary, linked bigint")
    return materialize(links, "links")


def _build_candidate_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    members = _assign_blocks(sets)
    return _tiles(members, _find_candidate_block_pairs(members, threshold))


def _tiles(members: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Build a ``(members, split)`` tile for each block with multiple sets and each block pair.

    ``split`` is the index at which the second block's sets start, or 0 for a single block.
    """
    member = struct("set_key", "copies", "n_shingles", "tokens")
    blocks = members.groupBy("block").agg(collect_list(member).alias("members"))
    single_tiles = blocks.filter(F.size("members") > 1).select(
        "members", lit(0).alias("split")
    )
    pair_tiles = (
        block_pairs.join(blocks.hint("merge"), "block")
        .join(blocks.toDF("other", "others").hint("merge"), "other")
        .select(
            concat("members", "others").alias("members"),
            F.size("members").alias("split"),
        )
    )
    return single_tiles.unionByName(pair_tiles)


def _assign_blocks(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate the candidate sets, count their ``copies`` and assign each to a ``block``.

    When an anchor spans several blocks, the ``parent`` column arranges them in a binary tree.
    """
    key_cols = ["set_key", "anchor", "n_shingles", *extra_cols]
    candidates = sets.filter(col("anchor").isNotNull())
    n_blocks = ceil(
        greatest(count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_TOKENS)
    )
    block_counts = (
        candidates.select(key_cols)
        .distinct()
        .groupBy("anchor")
        .agg(n_blocks.alias("parts"))
    )
    distinct_sets = candidates.groupBy(key_cols).agg(
        count("*").alias("copies"), first("tokens").alias("tokens")
    )
    block_index = pmod(xxhash64("set_key"), coalesce("parts", lit(1)))
    parent = xxhash64("anchor", shiftright(block_index, 1))
    members = (
        Lookup(block_counts.filter("parts > 1"), "anchor")
        .join(distinct_sets, "left")
        .withColumn("block", xxhash64("anchor", block_index))
        .withColumn("parent", when(col("parts") > 1, parent))
    )
    return materialize(members.drop("parts"), "blocks").filter(col("block").isNotNull())


def _find_candidate_block_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(block, other)`` pairs that share a prefix n-gram and pass the size filters."""
    postings = _build_prefix_postings(members, threshold, "block")
    other_postings = postings.toDF("token", "other", "other_smallest", "other_reach")
    return _apply_size_filter(
        postings.join(other_postings, "token").filter("block < other")
    )


def _find_cross_family_block_pairs(
    members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Like ``_find_candidate_block_pairs``, but never generate pairs within one ``family``."""
    postings = _build_prefix_postings(members, threshold, "block", "family")
    other_postings = postings.toDF(
        "token", "other", "other_family", "other_smallest", "other_reach"
    )
    token_families = other_postings.select("token", "other_family").distinct()
    cross_family = postings.join(token_families, "token").filter(
        "family < other_family"
    )
    return _apply_size_filter(
        cross_family.join(other_postings, ["token", "other_family"])
    )


def _build_prefix_postings(
    members: DataFrame, threshold: Fraction, *group_cols: str
) -> DataFrame:
    """Build an inverted index of prefix n-grams as ``(token, *group_cols, smallest, reach)``.

    If a set has ``n_remaining`` tokens from its first common token onward, the overlap cannot
    exceed that count. This gives ``reach``, an upper bound on the size of a matching set. At the
    first token, the bound is equivalent to the length filter.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size = col("n_shingles")
    n_stored = F.size("tokens")
    min_overlap = expr(
        f"int((n_shingles * {numerator} + {denominator - 1}) div {denominator})"
    )
    prefix = posexplode(F.slice("tokens", 1, n_stored - min_overlap + 1)).alias(
        "position", "token"
    )
    n_remaining = (col("stored") - col("position")).cast("bigint")
    return (
        members.select(*group_cols, size, n_stored.alias("stored"), prefix)
        .groupBy("token", *group_cols)
        .agg(
            F.min(size * numerator).alias("smallest"),
            F.max(n_remaining * (numerator + denominator) - size * numerator).alias(
                "reach"
            ),
        )
    )


def _apply_size_filter(candidate_pairs: DataFrame) -> DataFrame:
    filtered_pairs = candidate_pairs.filter(
        "smallest <= other_reach AND other_smallest <= reach"
    )
    return filtered_pairs.select("block", "other").distinct()


def _join_tiles(batches: Batches, threshold: Fraction) -> Iterator[tuple]:
    """Yield ``(members, x, y, overlap)`` for each tile with at least one similar pair."""
    for batch in batches:
        for row, split in zip(
            batch["members"], batch["split"].to_pylist(), strict=True
        ):
            members = row.values
            tokens = members.field("tokens")
            sizes = members.field("n_shingles").to_numpy()
            tile = Tile(flatten_to_numpy(tokens), lengths(tokens), sizes)
            x, y, overlap = tile.similar_pairs(threshold, split)
            if len(x):
                yield members, x, y, overlap


def _emit_all_links(batches: Batches, threshold: Fraction) -> Batches:
    for members, x, y, overlap in _join_tiles(batches, threshold):
        keys = members.field("set_key")
        sizes = members.field("n_shingles").to_numpy()
        jaccard = overlap / (sizes[x] + sizes[y] - overlap)
        yield pa.record_batch(
            {"set_key": keys.take(x), "other_key": keys.take(y), "jaccard": jaccard}
        )


def _emit_spanning_links(batches: Batches, threshold: Fraction) -> Batches:
    """Emit each linked set in a tile with its local component root and its count of linked rows."""
    for members, x, y, _ in _join_tiles(batches, threshold):
        keys = members.field("set_key")
        copies = members.field("copies").to_numpy()
        src, dst = np.append(x, y), np.append(y, x)
        roots = np.arange(len(members))
        while (roots[x] != roots[y]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        link_counts = np.bincount(src, copies[dst]).astype(np.int64)
        nodes = np.flatnonzero(link_counts)
        yield pa.record_batch(
            {
                "node": keys.take(nodes),
                "other": keys.take(roots[nodes]),
                "linked": link_counts[nodes],
            }
        )
