"""Near-duplicate detection with an exact Jaccard join on word shingles (grouped prefix join).

Shingles are sorted by ascending frequency. Two sets can only meet the threshold if their leading
shingles, their *prefixes*, overlap, with the match falling in the smaller set's even shorter
*head* (indexing prefix). Sets with the same prefix and size get the same result from every filter,
so they form one *group*: group pairs are filtered before their members are expanded and verified.

Groups are batched into *cells* of bounded size, and each cell pair is processed by one task. The
task returns link counts and a spanning forest, so even a large cluster of near duplicates never
produces a row per pair. Sets close to such a cluster's centroid form a *clique*: they are
guaranteed to be linked to each other, so their links are counted without pairwise comparison.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tickloom.llm.arrays import sizes_to_offsets, offsets_to_row_indices
from tickloom.llm.blocks import Block, Blocks
from tickloom.llm.corpus import carried
from tickloom.llm.words import Hashes, distinct, shingles, hash_words
from tickloom.operators.components import find_connected_components
from tickloom.operators.joins import lookup_join
from tickloom.storage import CheckpointFn, make_checkpointer

_PROFILE_SCHEMA = "doc_id long, size long, set_key binary, home long, prefix array<long>, shared array<long>"
_LINK_SCHEMA = "set_id long, joined_to long, links long"
_SHINGLES_PER_SET = 512
_COLUMNS_PER_PRODUCT = 2048


def cluster_by_jaccard(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, cell_sets: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented by its set of ``words``-word shingles, with A-Z lowercased; a
    shorter document is a single shingle. Two documents are linked if the Jaccard similarity of
    their sets is at least ``threshold``. ``component_id`` is the minimum id in the connected
    component, and ``n_links`` counts directly linked documents, including exact duplicates.
    Shingles are compared by 64-bit hash. ``cell_sets`` bounds the work per task and does not
    affect the result.

    Null, empty and blank texts have no shingles and no links. Rows with a null ``doc_id`` are
    dropped, rows with the same ``doc_id`` count as one document, and other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]."
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    checkpoint = make_checkpointer(docs.sparkSession, "jaccard-join")
    profiles = checkpoint(
        Blocks.of(docs).with_counts(
            lambda block: distinct(shingles(hash_words(block.texts), words)),
            partial(_build_set_profiles, min_jaccard),
            _PROFILE_SCHEMA,
        )
    )
    candidates = profiles.where(col("home").isNotNull())
    sets = checkpoint(
        candidates.groupBy("set_key", "home", "size").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
    )
    set_shingles = candidates.select(col("doc_id").alias("set_id"), "prefix", "shared")
    cliques = checkpoint(
        _find_cliques(sets, set_shingles, min_jaccard, cell_sets, checkpoint)
    )
    sets_with_cliques = sets.join(cliques.drop("copies"), "set_id", "left")
    pairs = _cell_pairs(
        checkpoint(
            _build_cells(sets_with_cliques, set_shingles, min_jaccard, cell_sets)
        ),
        min_jaccard,
        cell_sets,
        checkpoint,
    )
    verified = pairs.mapInArrow(
        partial(_verify_candidate_pairs, min_jaccard), _LINK_SCHEMA
    )
    links = checkpoint(verified.unionByName(_clique_links(cliques)))
    documents = profiles.select("doc_id", "size", "set_key")
    components = _assign_components(sets, links, checkpoint)
    return lookup_join(documents, components, ["set_key"], "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per :func:`cluster_by_jaccard` cluster, the one with the smallest ``doc_id``.

    All columns are preserved. Texts without words are kept; rows with a null ``doc_id`` are not.
    """
    clusters = cluster_by_jaccard(docs, words, threshold)
    canonical_ids = clusters.where(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    rows = carried(docs).withColumn("doc_id", col("row.doc_id").cast("long"))
    # Rank before the join so that Spark can drop duplicate ids ahead of the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    deduplicated = rows.withColumn("repeat", row_number).where(col("repeat") == 1)
    return deduplicated.join(canonical_ids, "doc_id").select("row.*")


def _meets_threshold(min_jaccard: Fraction, overlap, size_a, size_b):
    """Check the Jaccard threshold given two set sizes and their overlap (arrays or columns)."""
    return (
        overlap * min_jaccard.denominator
        >= (size_a + size_b - overlap) * min_jaccard.numerator
    )


def _build_set_profiles(
    min_jaccard: Fraction, block: Block, sets: Hashes, magnitudes: np.ndarray
) -> pa.Table:
    """Build a profile of each document's shingle set, including a prefix if a match is possible.

    Shingles that occur once in the corpus sort first and cannot match, so they are omitted from
    ``prefix`` and ``shared``. ``home`` is the bucket key: a shingle from the most frequent end of
    the prefix, which near duplicates tend to share.
    """
    sizes = sets.sizes
    min_overlap = -(-sizes * min_jaccard.numerator // min_jaccard.denominator)
    prefix_sizes = (
        np.diff(sizes_to_offsets(magnitudes > 1)[sets.offsets]) - min_overlap + 1
    )
    set_keys, bucket_keys, prefixes, shared = ([None] * len(sizes) for _ in range(4))
    for row in np.flatnonzero(sizes):
        span = slice(sets.offsets[row], sets.offsets[row + 1])
        set_keys[row] = xxh3_128_digest(sets.keys[span])
        if prefix_sizes[row] > 0:
            is_shared = magnitudes[span] > 1
            hashes = sets.keys[span][is_shared].view(np.int64)
            counts = magnitudes[span][is_shared]
            prefix_indices = np.argsort(counts, kind="stable")[: prefix_sizes[row]]
            bucket_keys[row] = hashes[prefix_indices[counts[prefix_indices].argmax()]]
            prefixes[row], shared[row] = hashes[prefix_indices], hashes
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "size": sizes,
            "set_key": pa.array(set_keys, pa.binary()),
            "home": pa.array(bucket_keys, pa.int64()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _split_skewed_buckets(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Salt skewed ``home`` buckets, adding the split count ``parts`` and each set's ``part``."""
    load = F.sum(greatest(col("size") / _SHINGLES_PER_SET, lit(1.0)))
    buckets = sets.groupBy("home").agg(ceil(load / cell_sets).alias("parts"))
    sets_with_parts = lookup_join(
        sets, buckets.where(col("parts") > 1), ["home"], "set_id", "left"
    )
    return sets_with_parts.withColumn(
        "part", pmod(xxhash64("set_id"), coalesce("parts", lit(1)))
    )


def _find_cliques(
    sets: DataFrame,
    set_shingles: DataFrame,
    min_jaccard: Fraction,
    cell_sets: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the sets that belong to a ``clique``, with their document counts.

    The centroid ``c`` of a skewed bucket contains the shingles found in most sets of one of its
    parts. Two sets share at least ``|x & c| + |y & c| - |c|`` shingles, so if each meets the
    threshold under that bound when paired with itself, they also meet it with each other.
    """
    sample = (
        _split_skewed_buckets(sets, cell_sets)
        .where("parts > 1 and part = 0")
        .join(set_shingles, "set_id")
    )
    centroids = checkpoint(
        sample.withColumn("sampled", count("*").over(Window.partitionBy("home")))
        .withColumn("held", explode("shared"))
        .groupBy(col("home").alias("clique"), "parts", "sampled", "held")
        .count()
        .where(2 * col("count") > col("sampled"))
        .groupBy("clique", "parts")
        .agg(collect_list("held").alias("centre"))
    )
    # A near duplicate that lacks the cluster's bucket key is keyed by another centroid shingle.
    bucket_cliques = (
        centroids.withColumn("home", explode("centre"))
        .groupBy("home")
        .agg(F.max(struct("parts", "clique"))["clique"].alias("clique"))
    )
    candidates = lookup_join(sets, bucket_cliques, ["home"], "set_id").join(
        set_shingles, "set_id"
    )
    min_overlap = 2 * size(array_intersect("shared", "centre")).cast("long") - size(
        "centre"
    )
    return (
        lookup_join(candidates, centroids, ["clique"], "set_id")
        .where(_meets_threshold(min_jaccard, min_overlap, col("size"), col("size")))
        .select("set_id", "copies", "clique")
    )


def _clique_links(cliques: DataFrame) -> DataFrame:
    clique_stats = cliques.groupBy("clique").agg(
        F.min("set_id").alias("joined_to"), F.sum("copies").alias("documents")
    )
    links = (col("documents") - col("copies")).alias("links")
    return lookup_join(cliques, clique_stats, ["clique"], "set_id").select(
        "set_id", "joined_to", links
    )


def _build_cells(
    sets: DataFrame, set_shingles: DataFrame, min_jaccard: Fraction, cell_sets: int
) -> DataFrame:
    """Collect the groups of each clique or remaining bucket into one cell, or several if skewed."""
    bucket_key = when(col("clique").isNull(), col("home")).otherwise(xxhash64("clique"))
    salted = _split_skewed_buckets(sets.withColumn("home", bucket_key), cell_sets)
    members = salted.withColumn("cell", xxhash64("home", "part")).join(
        set_shingles, "set_id"
    )
    groups = (
        members.repartition("cell")
        .groupBy("cell", "clique", "size", "prefix")
        .agg(
            F.max(size("shared")).cast("long").alias("most_common"),
            collect_list(struct("set_id", "copies", "shared")).alias("members"),
        )
    )
    # A set shares at least this fraction of its shingles with any match of equal or larger size.
    overlap_ratio = 2 * min_jaccard / (1 + min_jaccard)
    head_size = f"most_common - (size * {overlap_ratio.numerator} - 1) div {overlap_ratio.denominator}"
    head = F.slice("prefix", 1, greatest(expr(head_size), lit(0)).cast("int"))
    return groups.groupBy("cell", "clique").agg(
        collect_list(struct("size", "most_common", "prefix", "members")).alias(
            "groups"
        ),
        array_distinct(flatten(collect_list("prefix"))).alias("shingles"),
        array_distinct(flatten(collect_list(head))).alias("heads"),
        F.sum(size("members")).alias("sets"),
        F.min("size").alias("size"),
        F.max("most_common").alias("most_common"),
    )


def _cell_pairs(
    cells: DataFrame, min_jaccard: Fraction, cell_sets: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the groups of each cell pair, including self-pairs, where a prefix overlaps a head.

    Each cell first looks up the other *units* indexed under its shingles. All cells of a clique
    form one unit, so they are never paired with each other.
    """
    units = cells.withColumn("unit", coalesce("clique", "cell"))
    probes = units.withColumn("shingle", explode("shingles"))
    postings = units.withColumn("shingle", explode("heads"))
    candidates = checkpoint(
        _find_candidate_units(probes, postings, min_jaccard, cell_sets, checkpoint)
    )
    clique_postings = postings.where(col("clique").isNotNull()).select(
        "shingle", "unit", "cell"
    )
    join_keys = ["shingle", "other_unit"]
    cell_ids = ("cell", coalesce("other", "other_unit"))
    pairs = (
        lookup_join(
            candidates,
            clique_postings.toDF(*join_keys, "other"),
            join_keys,
            "cell",
            "left",
        )
        .select(least(*cell_ids).alias("cell"), greatest(*cell_ids).alias("other"))
        .distinct()
    )
    cell_groups = cells.select("cell", "groups")
    cross_pairs = pairs.join(cell_groups, "cell").join(
        cell_groups.toDF("other", "other_groups"), "other"
    )
    self_pairs = cells.where("sets > 1 and size(heads) > 0 and clique is null").select(
        "groups"
    )
    return cross_pairs.select("groups", "other_groups").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _find_candidate_units(
    probes: DataFrame,
    postings: DataFrame,
    min_jaccard: Fraction,
    cells_per_salt: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Pair each ``cell`` with every candidate ``other_unit``, plus the ``shingle`` for cliques.

    The join is salted to limit skew: cells that probe a hot shingle are split into buckets of
    about ``cells_per_salt``, and that shingle's units are replicated to each bucket.
    """
    salt_counts = probes.groupBy("shingle").agg(
        ceil(count("*") / cells_per_salt).alias("lanes")
    )
    hot_keys = checkpoint(salt_counts.where(col("lanes") > 1))
    num_salts = coalesce("lanes", lit(1))
    units = postings.groupBy("shingle", col("unit").alias("other_unit")).agg(
        bool_or(col("clique").isNotNull()).alias("is_clique"),
        F.min("size").alias("other_size"),
        F.max("most_common").alias("other_common"),
    )
    probe_side = lookup_join(probes, hot_keys, ["shingle"], "cell", "left")
    index_side = lookup_join(units, hot_keys, ["shingle"], "other_unit", "left")
    all_salts = explode(sequence(lit(0), num_salts - 1))
    max_overlap = least("most_common", "other_common")
    return (
        probe_side.withColumn("lane", pmod("cell", num_salts))
        .join(
            index_side.withColumn("lane", all_salts).hint("merge"), ["shingle", "lane"]
        )
        .where(col("unit") != col("other_unit"))
        .where(
            _meets_threshold(min_jaccard, max_overlap, col("size"), col("other_size"))
        )
        .select(
            "cell",
            "other_unit",
            when(col("is_clique"), col("shingle")).alias("shingle"),
        )
        .distinct()
    )


def _verify_candidate_pairs(
    min_jaccard: Fraction, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        links = [np.empty((3, 0), np.int64)]
        for groups, other_groups in zip(
            batch["groups"], batch["other_groups"], strict=True
        ):
            links.extend(_link_cells(min_jaccard, groups.values, other_groups.values))
        yield pa.record_batch(list(np.hstack(links)), ["set_id", "joined_to", "links"])


class _Members(NamedTuple):
    group: np.ndarray
    set_id: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray


def _link_cells(
    min_jaccard: Fraction, left: pa.Array, other: pa.Array | None
) -> Iterator[np.ndarray]:
    """Yield the id, minimum connected id and link count of each linked set in a cell pair."""
    right = left if other is None else other
    size_a, size_b = (groups.field("size").to_numpy() for groups in (left, right))
    max_overlap = np.minimum.outer(
        *(groups.field("most_common").to_numpy() for groups in (left, right))
    )
    prefixes = (
        groups.field("prefix").to_numpy(zero_copy_only=False)
        for groups in (left, right)
    )
    is_candidate = (_intersection_sizes(*prefixes) > 0) & _meets_threshold(
        min_jaccard, max_overlap, size_a[:, None], size_b
    )
    if not is_candidate.any():
        return

    a = _expand_groups(left, is_candidate.any(axis=1))
    b = _expand_groups(right, is_candidate.any(axis=0))
    overlap = _intersection_sizes(a.shingles, b.shingles)
    adjacency = is_candidate[np.ix_(a.group, b.group)] & (a.set_id[:, None] != b.set_id)
    adjacency &= _meets_threshold(
        min_jaccard, overlap, size_a[a.group, None], size_b[b.group]
    )
    min_ids_a, min_ids_b = _propagate_min_ids(adjacency, a.set_id, b.set_id)
    yield np.stack([a.set_id, min_ids_a, adjacency @ b.copies])[
        :, adjacency.any(axis=1)
    ]
    # In a self-pair each set appears on both sides, so its links were already counted above.
    links_b = np.zeros_like(b.copies) if other is None else a.copies @ adjacency
    yield np.stack([b.set_id, min_ids_b, links_b])[:, adjacency.any(axis=0)]


def _expand_groups(groups: pa.Array, mask: np.ndarray) -> _Members:
    member_lists = groups.field("members").filter(mask)
    members = member_lists.flatten()
    return _Members(
        np.repeat(np.flatnonzero(mask), member_lists.value_lengths().to_numpy()),
        members.field("set_id").to_numpy(),
        members.field("copies").to_numpy(),
        members.field("shared").to_numpy(zero_copy_only=False),
    )


def _intersection_sizes(left, right) -> np.ndarray:
    """Compute pairwise intersection sizes of two lists of sets via incidence matrix products."""
    sets = [*left, *right]
    rows = offsets_to_row_indices(sizes_to_offsets([len(values) for values in sets]))
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    present_by_side = np.zeros((2, len(values)), bool)
    present_by_side[(rows >= len(left)).astype(np.intp), columns] = True
    is_shared = present_by_side.all(axis=0)
    rows = rows[is_shared[columns]]
    columns = sizes_to_offsets(is_shared)[columns[is_shared[columns]]]
    counts = np.zeros((len(left), len(right)), np.int64)
    width = int(is_shared.sum())
    for start in range(0, width, _COLUMNS_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_PRODUCT, width - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def _propagate_min_ids(adjacency: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray):
    """Propagate minimum ids across a bipartite graph until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        ids_b = np.minimum(
            ids_b, np.where(adjacency, ids_a[:, None], sentinel).min(axis=0)
        )
        next_ids_a = np.minimum(ids_a, np.where(adjacency, ids_b, sentinel).min(axis=1))
        if np.array_equal(next_ids_a, ids_a):
            return ids_a, ids_b
        ids_a = next_ids_a


def _assign_components(
    sets: DataFrame, links: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    roots = find_connected_components(links.select("set_id", "joined_to")).toDF(
        "set_id", "root"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    enriched = sets.join(link_counts, "set_id", "left").join(roots, "set_id", "left")
    return checkpoint(
        enriched.select(
            "set_key",
            coalesce("root", "set_id").alias("component_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
