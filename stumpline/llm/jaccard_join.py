"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search". A *token* is a
hashed shingle.

1. Deduplicate texts and count tokens across the corpus. Sets with too many unique tokens cannot
   match anything and are pruned, which removes most sets. Linked sets that differ only in unique
   tokens, such as instances of one template, are merged into a single node.
2. Partition the remaining sets by MinHash into size-bounded groups of similar sets. Each group is
   stored with the union of its tokens, which is its row of the matrix.
3. Self-join the matrix on the members' rarest tokens (prefix filtering). Linked sets must share
   some of these, so there are no false negatives, and common phrases never become join keys.
4. For each candidate group pair, query every member of one group against the other. Its overlap
   with that group's union is an upper bound on its overlap with any member, so exact overlaps are
   computed only if the bound meets the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stumpline.algorithms.joins import join_grouped
from stumpline.llm import arrays, columns
from stumpline.llm.blocks import MagnitudeLookup, TextBlocks
from stumpline.llm.links import (
    LINK_REPORT_SCHEMA,
    LinkReport,
    resolve_components,
    reports_to_batch,
    build_tile_reports,
)
from stumpline.sources.storage import Scratch, store

# Rare tokens two groups must share to be a candidate pair. Each prefix is extended by this many.
_MIN_PREFIX_OVERLAP = 4
# Minimum weight of a set when sizing groups, which bounds the number of members per group.
_MIN_WEIGHT = 256
_COLUMNS_PER_CHUNK = 8192


def _build_shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in a block, flattened, and their offsets."""
    words, offsets = arrays.split_words(
        pc.ascii_lower(arrays.get_contiguous_column(block, "text"))
    )
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes = hashes[encoded.indices.to_numpy()]
    shingles = arrays.rolling_hashes(hashes, width)
    sets = [
        (
            arrays.distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else arrays.rolling_hashes(hashes[start:stop], stop - start)
        )
        for start, stop in pairwise(offsets.tolist())
    ]
    return np.concatenate(sets), arrays.sizes_to_offsets(
        [len(tokens) for tokens in sets]
    )


def _build_token_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each distinct text's set ``size`` and, unless pruned, its shared ``tokens``.

    Tokens are sorted rarest first. The first ``n_rare`` form the prefix used to find candidates.
    """

    def prune_tokens(block: pa.Table, lookup_magnitudes: MagnitudeLookup) -> pa.Table:
        hashes, offsets = _build_shingle_sets(block, width)
        magnitudes = lookup_magnitudes(hashes)
        sizes = np.diff(offsets)
        num_shared = np.diff(arrays.sizes_to_offsets(magnitudes > 0)[offsets])
        slack = num_shared - (percent * sizes + 99) // 100
        keep_mask = (magnitudes > 0) & np.repeat(slack >= 0, sizes)
        # With the magnitude in the leading bits, numeric order puts rare tokens first.
        tokens = magnitudes[keep_mask].astype(np.int64) << 57
        tokens |= (hashes[keep_mask] >> np.uint64(7)).astype(np.int64)
        token_offsets = arrays.sizes_to_offsets(keep_mask)[offsets]
        for start, stop in pairwise(arrays.distinct(token_offsets)):
            tokens[start:stop].sort()
        return pa.table(
            {
                "key": block["key"],
                "size": sizes,
                "n_rare": np.clip(slack + _MIN_PREFIX_OVERLAP, 0, num_shared).astype(
                    np.int32
                ),
                "tokens": arrays.to_list_array(tokens, token_offsets),
            }
        )

    return TextBlocks(texts).with_counts(
        lambda block: _build_shingle_sets(block, width)[0],
        prune_tokens,
        "key binary, size long, n_rare int, tokens array<long>",
    )


def _assign_nodes_and_families(sets: DataFrame, percent: int) -> DataFrame:
    """Add each set's ``node``, shared by equivalent linked sets, and its MinHash ``family``.

    Equivalent sets have the same size and shared tokens, so are equally similar to any other set.
    """
    num_shared = size("tokens")
    can_merge = (num_shared > 0) & (
        100.0 * num_shared >= percent * (2 * col("size") - num_shared)
    )
    node = when(can_merge, columns.content_key("size", "tokens")).otherwise(col("key"))
    # Edits introduce rare tokens, so near-duplicates overlap most in their more frequent half.
    frequent_tokens = F.slice(
        "tokens", floor(num_shared / 2).cast("int") + 1, num_shared
    )
    min_hash = array_min(transform(frequent_tokens, lambda token: xxhash64(token)))
    return sets.withColumns({"node": node, "family": min_hash})


def _aggregate_nodes(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return a representative ``key``, ``copies`` and ``least_id`` for each non-empty node."""
    text_stats = members.groupBy("key").agg(
        count("*").alias("copies"), F.min("doc_id").alias("id")
    )
    return (
        sets.filter(col("size") > 0)
        .join(text_stats, "key")
        .groupBy("node", "size", "family")
        .agg(
            F.min("key").alias("key"),
            F.sum("copies").alias("copies"),
            F.min("id").alias("least_id"),
        )
    )


def _partition_into_groups(
    nodes: DataFrame, sets: DataFrame, group_tokens: int
) -> DataFrame:
    """Partition nodes into groups of up to about ``group_tokens`` and compute token unions."""
    nodes = nodes.filter(col("family").isNotNull())
    weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    families = nodes.groupBy("family").agg(ceil(weight / group_tokens).alias("parts"))
    token_sets = sets.filter(col("family").isNotNull()).select(
        "key", "n_rare", "tokens"
    )

    def union_tokens(get_tokens):
        return sort_array(array_distinct(flatten(transform("members", get_tokens))))

    return (
        join_grouped(nodes, families, "family")
        .join(token_sets, "key")
        .groupBy("family", pmod(xxhash64("key"), "parts"))
        .agg(
            collect_list(struct("node", "size", "copies", "n_rare", "tokens")).alias(
                "members"
            )
        )
        .select(
            monotonically_increasing_id().alias("group"),
            array_min("members.size").alias("smallest"),
            array_max("members.size").alias("largest"),
            size("members").alias("n_members"),
            union_tokens(lambda member: F.slice(member.tokens, 1, member.n_rare)).alias(
                "rare"
            ),
            union_tokens(lambda member: member.tokens).alias("union"),
            "members",
        )
    )


def _find_candidate_group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return the group pairs (one, other) that pass the size and prefix filters."""
    matrix = groups.select(
        "group", "smallest", "largest", explode("rare").alias("token")
    )
    other_matrix = matrix.toDF("other", "other_smallest", "other_largest", "token")
    min_overlap = ceil(greatest("smallest", "other_smallest") * percent / 100)
    return (
        matrix.join(other_matrix, "token")
        .filter(col("group") < col("other"))
        .filter(100 * col("largest") >= percent * col("other_smallest"))
        .filter(100 * col("other_largest") >= percent * col("smallest"))
        .groupBy(col("group").alias("one"), "other")
        .agg(
            (count("*") >= least(F.min(min_overlap), lit(_MIN_PREFIX_OVERLAP))).alias(
                "enough"
            )
        )
        .filter("enough")
    )


@dataclass
class _Group:
    """A group in sparse coordinate format: set ``owners[i]`` contains ``union[places[i]]``."""

    keys: list[bytes]
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, record: pa.StructScalar) -> "_Group":
        members = record["members"].values
        union = record["union"].values.to_numpy()
        tokens, offsets = arrays.flatten_lists(members.field("tokens"))
        return cls(
            members.field("node").to_pylist(),
            members.field("size").to_numpy(),
            members.field("copies").to_numpy(),
            union,
            np.repeat(np.arange(len(members)), np.diff(offsets)),
            np.searchsorted(union, tokens.to_numpy()),
        )

    def qualifying(self, token_indices: np.ndarray, percent: int) -> np.ndarray:
        """Return the members that could match a set sharing only ``union[token_indices]``."""
        mask = np.isin(self.places, token_indices, kind="table")
        max_overlaps = np.bincount(self.owners[mask], minlength=len(self.keys))
        return np.flatnonzero(100 * max_overlaps >= percent * self.sizes)

    def opened(
        self, member_indices: np.ndarray, token_indices: np.ndarray
    ) -> np.ndarray:
        """Build the 0/1 incidence matrix for the given members and sorted token indices."""
        mask = np.isin(self.places, token_indices, kind="table")
        matrix = np.zeros((len(self.keys), len(token_indices)), np.float32)
        matrix[self.owners[mask], np.searchsorted(token_indices, self.places[mask])] = 1
        return matrix[member_indices]


def _find_similar_pairs(
    left: _Group, right: _Group, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left`` and ``right`` member indices of each pair that meets the threshold."""
    if left is right:
        left_cols = right_cols = np.flatnonzero(np.bincount(left.places) > 1)
    else:
        _, left_cols, right_cols = np.intersect1d(
            left.union, right.union, True, return_indices=True
        )
    queries = left.qualifying(left_cols, percent)
    targets = right.qualifying(right_cols, percent)
    overlaps = np.zeros((len(queries), len(targets)), np.int64)
    if overlaps.size:
        for start in range(0, len(left_cols), _COLUMNS_PER_CHUNK):
            chunk = slice(start, start + _COLUMNS_PER_CHUNK)
            product = (
                left.opened(queries, left_cols[chunk])
                @ right.opened(targets, right_cols[chunk]).T
            )
            overlaps += product.astype(np.int64)
    union_sizes = left.sizes[queries, None] + right.sizes[targets] - overlaps
    query_idx, target_idx = np.nonzero(100 * overlaps >= percent * union_sizes)
    return queries[query_idx], targets[target_idx]


def _find_group_links(
    left: _Group, right: _Group | None, percent: int
) -> list[LinkReport]:
    """Return reports of the links between two groups, or within ``left`` if ``right`` is None."""
    left_idx, right_idx = _find_similar_pairs(left, right or left, percent)
    if right is None:
        return build_tile_reports(
            left.keys,
            left.copies,
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
    copies = np.concatenate((left.copies, right.copies))
    return build_tile_reports(
        left.keys + right.keys, copies, left_idx, right_idx + len(left.keys)
    )


def _reports(groups: DataFrame, percent: int) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = []
            for left, right in zip(*batch.columns):
                right = _Group.of(right) if right.is_valid else None
                reports += _find_group_links(_Group.of(left), right, percent)
            yield reports_to_batch(reports)

    payload = struct("union", "members")
    group_payloads = groups.select("group", payload)
    inter_group_tiles = (
        _find_candidate_group_pairs(groups, percent)
        .join(group_payloads.toDF("one", "queries"), "one")
        .join(group_payloads.toDF("other", "targets"), "other")
        .select("queries", "targets")
    )
    intra_group_tiles = groups.filter(col("n_members") > 1).select(
        payload.alias("queries")
    )
    tiles = inter_group_tiles.unionByName(intra_group_tiles, allowMissingColumns=True)
    return tiles.mapInArrow(find_links, LINK_REPORT_SCHEMA)


def _assign_components(
    documents: DataFrame, width: int, percent: int, group_tokens: int
) -> DataFrame:
    """Run the similarity join, keeping each document's ``order`` and its component's ``root``."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    key = columns.content_key(columns.text_or_empty()).alias("key")
    members = documents.select(
        columns.document_id(), columns.document_sort_key().alias("order"), key
    )
    with Scratch(documents.sparkSession, "jaccard") as scratch:
        members = scratch.store(members.distinct())
        sets = _build_token_sets(
            documents.select(key, columns.text_or_empty()), width, percent
        )
        sets = scratch.store(_assign_nodes_and_families(sets, percent))
        nodes = scratch.store(_aggregate_nodes(sets, members))
        reports = scratch.store(
            _reports(
                scratch.store(_partition_into_groups(nodes, sets, group_tokens)),
                percent,
            )
        )
        components = resolve_components(
            nodes.selectExpr("node AS key", "copies", "least_id"), reports
        )
        assignments = (
            members.join(sets.select("key", "size", "node"), "key")
            .join(components.withColumnRenamed("key", "node"), "node", "left")
            .select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
                "order",
                "root",
            )
        )
        return store(assignments, "jaccard")


def jaccard_components(
    documents: DataFrame, width: int = 5, percent: int = 80, group_tokens: int = 1 << 16
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each document.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's set holds its distinct
    shingles of ``width`` words; a shorter text forms a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``percent`` / 100. ``component_id`` is the minimum doc_id
    in the connected component, and is null only if all those IDs are null.

    Null, empty and blank texts have no shingles and are never linked. Duplicate rows count once,
    different texts with the same ID remain separate, and other columns are dropped.
    ``group_tokens`` bounds task memory and does not affect the result.
    """
    return _assign_components(documents, width, percent, group_tokens).drop(
        "order", "root"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, group_tokens: int = 1 << 16
) -> DataFrame:
    """Keep the first document of each component by document sort key, preserving all columns.

    Documents with no words are all retained. The result is deduplicated on (doc_id, text).
    """
    assignments = _assign_components(documents, width, percent, group_tokens)
    canonical_keys = assignments.groupBy(coalesce("root", "order.key")).agg(
        F.min("order").key.alias("key")
    )
    packed_df = columns.pack_input_columns(
        documents, columns.document_key().alias("key")
    )
    return columns.unpack_input_columns(
        packed_df.dropDuplicates(["key"]).join(canonical_keys, "key", "left_semi")
    )
