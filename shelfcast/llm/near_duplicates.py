"""Near-duplicate detection using locality-sensitive hashing (LSH) on HyperMinHash sketches.

1. Texts with identical shingle sets are collapsed into a single node.
2. Nodes that match in a band of registers share a bucket. Each is compared only with the bucket's
   pivot (its most central node), which connects a large cluster of near duplicates in linear time.
3. Buckets that still contain multiple components, typically due to shared boilerplate, are split
   by their nodes' rarest shingles. This prefix filter (Xiao et al., 2008) loses no similar pairs.
4. The components within a bucket are compared with each other in tiles of bounded size. Buckets
   are never truncated, and pairs within the same component are skipped.

Candidate pairs are filtered by set size and estimated similarity, and become edges only after
verification against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    sliced_udf,
    iter_slices,
)
from shelfcast.llm.components import find_connected_components, with_component_root
from shelfcast.llm.frames import join_details, row_key
from shelfcast.llm.hyperminhash import HyperMinHash, compute_shingle_sets
from shelfcast.operators.joins import lookup
from shelfcast.operators.ranking import sort_into_blocks
from shelfcast.runtime import materialize, repartition_by_keys

# Limit on the total shingle count of the pairs verified in one batch (cell).
_MAX_SHINGLES_PER_CELL = 4_000_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, tile_side: int = 96
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Two rows are connected if the Jaccard similarity of their full texts' shingle sets is at least
    ``threshold``. Each component is identified by its smallest ID, and that row is marked as kept.
    Null IDs sort last, and ties between equal IDs are broken by a hash of the text. Null texts and
    texts with no words never match. Duplicate rows get the same result, other columns are ignored,
    and empty input yields empty output. ``tile_side`` bounds memory use per task and does not
    affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator()
    matcher = _SimilarityMatcher(
        shingle_words, exact_threshold, HyperMinHash.for_threshold(threshold)
    )
    keyed_docs = docs.select(row_key("text").alias("row_key"), "doc_id", "text")
    sketched_docs = keyed_docs.select(
        "row_key", "doc_id", matcher.sketch_of("text").alias("sketch")
    )
    sketches = materialize(
        sketched_docs.select("row_key", "doc_id", "sketch.*"), "sketches"
    )

    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    nodes = sketches.filter("size > 0").groupBy("fingerprint", "size")
    nodes = nodes.agg(
        F.min(sort_key).alias("best"), F.first("registers").alias("registers")
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    members = _get_bucket_members(nodes, matcher.sketch)
    candidates = join_details(
        nodes, materialize(members.select("node").distinct(), "rivals"), "node"
    )
    candidates = materialize(
        candidates.select("node", "best.row_key", "size", "registers"), "rivals"
    )
    texts = join_details(
        keyed_docs, candidates.select("row_key", "node"), "row_key"
    ).select("node", "text")
    texts = materialize(texts.dropDuplicates(["node"]), "texts")

    pivot_components = find_connected_components(
        matcher.confirm(matcher.pivot_pairs(members, candidates), texts)
    )
    unresolved = _filter_multi_component_buckets(
        with_component_root(
            members.filter("node != pivot"), pivot_components, "node", "component"
        )
    )
    prefix_buckets = _filter_multi_component_buckets(
        matcher.by_rare_shingles(unresolved, texts)
    )
    cross_edges = matcher.confirm(
        matcher.tile_pairs(
            _build_comparison_tiles(prefix_buckets, candidates, tile_side)
        ),
        texts,
    )
    components = find_connected_components(cross_edges.union(pivot_components))

    labelled_nodes = with_component_root(
        nodes.select("node", "fingerprint", "best"), components, "node", "component"
    )
    canonical_docs = labelled_nodes.groupBy("component").agg(
        F.min("best").alias("keeper")
    )
    canonical_by_fingerprint = lookup(
        labelled_nodes, canonical_docs, "component"
    ).select("fingerprint", "keeper")
    canonical = F.coalesce("keeper", sort_key)
    return lookup(sketches, canonical_by_fingerprint, "fingerprint", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        canonical["doc_id"].alias("component_id"),
        (canonical["row_key"] == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, unchanged and with one copy of each."""
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    duplicate_keys = (
        groups.groupBy("row_key", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.drop("count"), "duplicates")
    keyed_docs = docs.select(
        row_key("text").alias("row_key"), F.struct("*").alias("row")
    )
    deduped_df = join_details(keyed_docs, duplicate_keys, "row_key", "left_anti")
    if not (repeated_keys := duplicate_keys.filter("kept")).isEmpty():
        canonical_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        deduped_df = deduped_df.unionByName(
            join_details(keyed_docs, repeated_keys, "row_key")
            .groupBy("row_key")
            .agg(canonical_row)
        )
    return deduped_df.select("row.*")


def _get_bucket_members(nodes: DataFrame, sketch: HyperMinHash) -> DataFrame:
    """Return the members of every LSH bucket with multiple nodes, each with the bucket's ``pivot``.

    The pivot is the member whose buckets have the largest total size. This is typically the
    original of a set of near duplicates, or a text that consists mostly of shared boilerplate.
    """
    band_bytes = 2 * sketch.band_size
    bands = nodes.select(
        "*", F.explode(F.lit(list(range(sketch.n_bands)))).alias("band")
    )
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    bands = bands.select("node", bucket.alias("bucket"))
    bucket_sizes = materialize(
        bands.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialize(
        join_details(bands, bucket_sizes, "bucket").select(*bands.columns, centrality),
        "members",
    )
    pivots = members.groupBy("bucket").agg(
        F.expr("max(struct(company, node)).node AS pivot")
    )
    return materialize(lookup(members.drop("company"), pivots, "bucket"), "members")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with multiple components, recording the largest as ``main``."""
    members = materialize(members, "members")
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("top"),
            F.sum("count").alias("n"),
        )
        .filter("top.count < n")
        .selectExpr("bucket", "top.component", "top.count", "n - top.count")
        .toDF("bucket", "main", "n_main", "n_strays")
    )
    return join_details(members, materialize(bucket_stats, "layout"), "bucket")


def _build_comparison_tiles(
    members: DataFrame, candidates: DataFrame, tile_side: int
) -> DataFrame:
    """Hash-partition each bucket into blocks and collect the nodes of each block pair into a tile.

    The main component gets its own blocks, which have negative IDs and are never paired with each
    other.
    """
    n_main_blocks, n_other_blocks = (
        F.ceil(F.col(count_col) / tile_side) for count_col in ("n_main", "n_strays")
    )
    node_hash = F.xxhash64("node")
    in_main = F.col("component") == F.col("main")
    block = F.when(in_main, -1 - F.pmod(node_hash, n_main_blocks)).otherwise(
        F.pmod(node_hash, n_other_blocks)
    )
    partner_blocks = F.sequence(
        F.when(in_main, 0).otherwise(-n_main_blocks), n_other_blocks - 1
    )
    replicated_df = (
        lookup(members, candidates, "node")
        .withColumns({"block": block, "partner": F.explode(partner_blocks)})
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    tile_keys = ["bucket", "low", "high"]
    node_struct = F.struct("node", "component", "block", "size", "reach", "registers")
    return (
        repartition_by_keys(replicated_df, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list(node_struct).alias("nodes"))
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Computes text sketches, and generates and verifies candidate pairs.

    A candidate pair has ``left`` and ``right`` node IDs and their combined set ``size``.
    """

    shingle_words: int
    threshold: Fraction
    sketch: HyperMinHash

    def sketch_of(self, text_col: str) -> Column:
        """Return a struct of the size, 128-bit fingerprint and registers of a text's shingle set."""

        def build_sketches(texts: pa.Array) -> pa.Array:
            shingle_sets = compute_shingle_sets(texts, self.shingle_words)
            registers = self.sketch.registers(shingle_sets)
            offsets = np.arange(len(shingle_sets) + 1) * registers[0].nbytes
            fields = {
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "registers": build_binary_array(registers, offsets),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return sliced_udf(
            build_sketches, "struct<size: long, fingerprint: binary, registers: binary>"
        )(text_col)

    def pivot_pairs(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs between each node and the pivots of its buckets."""

        def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_candidate = self._promising(
                    *(
                        self._registers(batch[f"{side}_registers"])
                        for side in ("left", "right")
                    ),
                    *(batch[f"{side}_size"].to_numpy() for side in ("left", "right")),
                )
                yield batch.select(["left", "right", "size"]).filter(is_candidate)

        pairs = members.selectExpr("node AS left", "pivot AS right")
        pairs = pairs.filter("left != right").distinct()
        for side in ("left", "right"):
            sketches = candidates.select("node", "size", "registers")
            pairs = lookup(
                pairs, sketches.toDF(side, f"{side}_size", f"{side}_registers"), side
            )
        pairs = pairs.withColumn("size", F.col("left_size") + F.col("right_size"))
        return pairs.mapInArrow(filter_pairs, "left long, right long, size long")

    def by_rare_shingles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Re-bucket nodes by each shingle that could be the rarest one shared by a matching pair.

        ``reach`` counts a node's shared shingles that are at least as frequent as the bucket's
        shingle, which gives an upper bound on its overlap. Nodes that cannot meet the threshold
        even with the best partner in the bucket are pruned.
        """

        def hash_shingles(batch: pa.Array) -> pa.Array:
            shingle_sets = compute_shingle_sets(batch, self.shingle_words)
            offsets = lengths_to_offsets(
                [len(shingle_set) for shingle_set in shingle_sets]
            )
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(shingle_sets).view(np.int64)
            )

        nodes = materialize(members.select("node", "component").distinct(), "crowd")
        hashes_col = sliced_udf(hash_shingles, "array<long>")("text").alias("hashes")
        sets_df = materialize(
            join_details(texts, nodes, "node").select(*nodes.columns, hashes_col),
            "sets",
        )
        shingles = sets_df.withColumn("size", F.size("hashes")).select(
            *nodes.columns, "size", F.explode("hashes").alias("bucket")
        )
        shingle_counts = shingles.groupBy("bucket").count().filter("count > 1")
        frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")

        # Two sets match if (numerator + denominator) * overlap >= numerator * (size + other size).
        numerator, denominator = self.threshold.as_integer_ratio()
        scaled_min_overlap = F.col("size").cast("long") * numerator
        slack = F.col("reach") * (numerator + denominator) - scaled_min_overlap
        prefixes = (
            lookup(shingles, shingle_counts, "bucket")
            .withColumn("reach", F.row_number().over(frequency_window).cast("long"))
            .filter(F.col("reach") * denominator >= scaled_min_overlap)
        )
        prefixes = materialize(prefixes, "prefixes")
        bucket_bounds = prefixes.groupBy("bucket").agg(
            F.min(scaled_min_overlap).alias("least_need"),
            F.max(slack).alias("most_slack"),
        )
        is_viable = (slack >= F.col("least_need")) & (
            F.col("most_slack") >= scaled_min_overlap
        )
        viable_df = lookup(prefixes, bucket_bounds, "bucket").filter(is_viable)
        return viable_df.select("bucket", "node", "component", "reach")

    def tile_pairs(self, tiles: DataFrame) -> DataFrame:
        """Return the candidate pairs between different components within each tile."""

        def find_tile_pairs(nodes: pa.StructArray, has_two_blocks: bool) -> np.ndarray:
            node, component, block, size, max_overlap = (
                nodes.field(i).to_numpy() for i in range(5)
            )
            is_ordered = (
                block[:, None] < block if has_two_blocks else node[:, None] > node
            )
            can_match = self._links(
                np.minimum(max_overlap[:, None], max_overlap), size[:, None] + size
            )
            left, right = np.nonzero(
                is_ordered & can_match & (component[:, None] != component)
            )
            registers = self._registers(nodes.field("registers"))
            is_candidate = self._promising(
                registers[left], registers[right], size[left], size[right]
            )
            return np.stack([node[left], node[right], size[left] + size[right]])[
                :, is_candidate
            ]

        def generate_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for nodes, has_two_blocks in zip(
                    batch["nodes"], batch["has_two_blocks"]
                ):
                    if (
                        pairs := find_tile_pairs(nodes.values, has_two_blocks.as_py())
                    ).size:
                        yield pa.record_batch(list(pairs), ["left", "right", "size"])

        tiles = tiles.selectExpr("nodes", "low < high AS has_two_blocks")
        return tiles.mapInArrow(
            generate_pairs, "left long, right long, size long"
        ).distinct()

    def confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold.

        Pairs are sorted and split into batches (cells) of bounded size, and each text is sent to a
        cell at most once.
        """

        def verify_pairs(pair_table: pa.Table, text_table: pa.Table) -> pa.Table:
            batches = iter_slices(text_table["text"].combine_chunks())
            shingle_sets = chain.from_iterable(
                compute_shingle_sets(batch, self.shingle_words) for batch in batches
            )
            sets_by_node = dict(zip(text_table["node"].to_pylist(), shingle_sets))
            node_pairs = zip(
                pair_table["left"].to_pylist(), pair_table["right"].to_pylist()
            )
            is_match = [
                self._linked(sets_by_node[left], sets_by_node[right])
                for left, right in node_pairs
            ]
            return pair_table.select(["left", "right"]).filter(
                pa.array(is_match, pa.bool_())
            )

        binned_pairs = pairs.selectExpr("ceil(log2(size)) AS scale", "left", "right")
        pairs_per_cell = (
            f"greatest(1, shiftright({_MAX_SHINGLES_PER_CELL}L, int(scale)))"
        )
        cells = sort_into_blocks(
            materialize(binned_pairs, "pairs"), binned_pairs.columns
        ).selectExpr(
            "scale", f"block_row DIV {pairs_per_cell} AS cell", "left", "right"
        )
        cell_nodes = cells.selectExpr(
            "scale AS text_scale",
            "cell AS text_cell",
            "explode(array(left, right)) AS node",
        )
        cell_texts = join_details(
            texts, materialize(cell_nodes.distinct(), "wanted"), "node"
        )
        cogrouped = cells.groupBy("scale", "cell").cogroup(
            cell_texts.groupBy("text_scale", "text_cell")
        )
        return materialize(
            cogrouped.applyInArrow(verify_pairs, "left long, right long"), "links"
        )

    def _registers(self, packed: pa.Array) -> np.ndarray:
        return (
            flatten_bytes(packed)[0]
            .view(np.uint16)
            .reshape(-1, self.sketch.n_registers)
        )

    def _links(
        self, overlap: np.ndarray | int, joint_size: np.ndarray | int
    ) -> np.ndarray | bool:
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (joint_size - overlap)

    def _promising(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        estimate = self.sketch.similarity(left, right, left_size, right_size)
        joint_size = left_size + right_size
        is_likely_match = estimate >= self.sketch.lowest_estimate(
            float(self.threshold), joint_size
        )
        return is_likely_match & self._links(
            np.minimum(left_size, right_size), joint_size
        )

    def _linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return self._links(overlap, len(left) + len(right))
