"""Self-join of documents on the Jaccard similarity of their word shingles.

1. Sketch every document in one scan. Documents with the same shingle set are exact duplicates,
   and only the one with the lowest id, their representative, enters the join.
2. Bucket representatives by the bands of their MinHash signatures (LSH). Large buckets are split
   into blocks, and each pair of blocks forms a tile, so no task has to hold a whole bucket.
3. Prune the candidate pairs in each tile with the Bayesian test in ``minhash``. Fetch text only
   for documents that still have a candidate, and verify those pairs exactly.
4. Emit a link count and one spanning edge per document in each tile, rather than every pair.

Bucket size is not capped. Exact duplicates take linear time, but counting the links among n
distinct, mutually similar texts takes O(n^2) comparisons, distributed across the tiles.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starmart.llm.blocks import (
    BLOCK_SIZE,
    block_udf,
    split_ranges_by_size,
    to_byte_buffer,
    group_offsets,
    get_lengths,
    concat_ranges,
    struct_array,
    sum_segments,
    rebatch_by_group,
    sanitize_text,
)
from starmart.llm.corpus import broadcast_if_small, read_corpus
from starmart.llm.minhash import BAND_SIZE, BayesianMinHash, ShingleSets
from starmart.operators.components import find_component_roots
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n_per_group
from starmart.storage.scratch import materialize

_TILE_KEYS = ["bucket", "band", "low_block", "high_block"]
_BLOCK_SHINGLES = 500_000
_PAIRS_PER_BATCH = 1 << 16


class JaccardJoin:
    """Links documents (``doc_id``, ``text``) with a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words of the full text, compared by a 64-bit hash
    of their exact spelling. Every link is verified. The false negative rate is on the order of
    ``tolerance`` for pairs exactly at the threshold, and far lower for more similar pairs. Each
    block of a bucket holds about ``block_documents`` documents, or fewer if they are long.

    A text shorter than ``shingle_words`` is a single shingle. Null or blank texts have no shingles
    and match nothing. Rows with the same id are one document; if their texts differ, the one with
    the lowest hash is used. Rows with a null id are excluded. Other columns are ignored, and empty
    input produces an empty result.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        tolerance: float = 1e-7,
        block_documents: int = 512,
    ):
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.block_documents = block_documents
        self.minhash = BayesianMinHash(threshold, tolerance)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its near-duplicate class and link count.

        ``class_id`` is the lowest id in the connected component, and ``representative`` is the
        lowest id with the same shingle set. ``n_links`` counts the other documents that meet the
        threshold, including exact duplicates, and ``n_rows`` counts the input rows with this id.
        """
        sketches = self._sketches(docs)
        representatives = _select_representatives(sketches)
        summaries = materialize(
            self._plausible_tiles(docs, representatives).mapInArrow(
                self._summarise, "doc_id bigint, joined_to bigint, n_links bigint"
            )
        )
        roots = find_component_roots(summaries.select("doc_id", "joined_to")).toDF(
            "doc_id", "root"
        )
        link_counts = summaries.groupBy("doc_id").agg(
            F.sum("n_links").alias("n_others")
        )
        linked = (
            representatives.join(link_counts, "doc_id", "left")
            .join(roots, "doc_id", "left")
            .selectExpr(
                "shingle_set",
                "doc_id AS least",
                "root",
                "n_copies - 1 + nvl(n_others, 0) AS n",
            )
            .filter("n > 0")
        )
        return lookup_join(sketches, linked, ["shingle_set"], "left").select(
            "doc_id",
            F.coalesce("root", "least", "doc_id").alias("class_id"),
            F.coalesce("n", F.lit(0)).alias("n_links"),
            F.coalesce("least", "doc_id").alias("representative"),
            "n_rows",
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all links between representatives as ``doc_id``, ``other_id`` and ``jaccard``.

        ``doc_id`` is always less than ``other_id``. Unlike ``classes``, the output grows
        quadratically with the size of a near-duplicate group.
        """
        tiles = self._plausible_tiles(
            docs, _select_representatives(self._sketches(docs))
        )
        return tiles.mapInArrow(
            self._list, "doc_id bigint, other_id bigint, jaccard double"
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per class (lowest id), keeping null-id rows and all columns."""
        classes = self.classes(docs)
        affected = materialize(classes.filter("doc_id != class_id OR n_rows > 1"))
        unaffected = docs.join(
            broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
        )
        duplicate_root_ids = affected.filter("doc_id = class_id").select("doc_id")
        rows = docs.select(
            "doc_id", sanitize_text("text").alias("text"), F.struct("*").alias("row")
        )
        return (
            _select_sketched_rows(rows, duplicate_root_ids)
            .select("row.*")
            .unionByName(unaffected)
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        sketch_udf = block_udf(
            docs.sparkSession,
            self._sketch,
            "struct<shingle_set: binary, n_shingles: bigint, signature: binary>",
        )
        sketches = _select_texts(docs).select(
            "doc_id",
            F.xxhash64("text").alias("hash"),
            sketch_udf("text").alias("sketch"),
        )
        return materialize(
            sketches.groupBy("doc_id")
            .agg(
                F.min_by("sketch", "hash").alias("sketch"), F.count("*").alias("n_rows")
            )
            .select("doc_id", "n_rows", "sketch.*")
        )

    def _tiles(self, representatives: DataFrame) -> DataFrame:
        """Return one row per representative per tile, skipping single-document buckets."""
        band = F.explode(F.sequence(F.lit(0), F.lit(self.minhash.n_bands - 1)))
        band_values = F.substring("signature", F.col("band") * BAND_SIZE + 1, BAND_SIZE)
        bucketed = representatives.withColumn("band", band).withColumn(
            "bucket", F.xxhash64("band", band_values)
        )
        weight = F.greatest(
            F.lit(_BLOCK_SHINGLES // self.block_documents), "n_shingles"
        )
        shared_buckets = materialize(
            bucketed.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.ceil(F.sum(weight) / _BLOCK_SHINGLES).alias("blocks"),
            )
            .filter("size > 1")
            .select("bucket", F.least("size", "blocks").alias("n_blocks"))
        )
        members = bucketed.join(shared_buckets, "bucket").select(
            "doc_id", "bucket", "band", "n_blocks"
        )
        return (
            members.join(representatives, "doc_id")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
            .withColumn(
                "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
            )
            .withColumn("low_block", F.least("block", "other_block"))
            .withColumn("high_block", F.greatest("block", "other_block"))
            .select(*_TILE_KEYS, "block", "doc_id", "n_copies", "signature")
        )

    def _plausible_tiles(
        self, docs: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Prune each tile to the documents that still have a candidate, and join their texts."""
        tiles = self._tiles(representatives)
        pruned = materialize(
            _repartition_by_tile(tiles).mapInArrow(self._thin_out, tiles.schema)
        )
        candidate_ids = materialize(pruned.select("doc_id").distinct())
        return _repartition_by_tile(
            pruned.join(
                _select_sketched_rows(_select_texts(docs), candidate_ids), "doc_id"
            )
        )

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        sets = ShingleSets.of(texts, self.shingle_words)
        return struct_array(
            shingle_set=pa.array(
                [xxh3_128_digest(sets[row]) for row in range(len(texts))]
            ),
            n_shingles=sets.sizes,
            signature=pa.array(
                [row.tobytes() for row in self.minhash.signatures(sets)]
            ),
        )

    def _survivors(self, tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of the pairs that pass the Bayesian test, ordered by left index."""
        tile_offsets = group_offsets(tiles, _TILE_KEYS)
        block_offsets = group_offsets(tiles, [*_TILE_KEYS, "block"])
        row_indices = np.arange(len(tiles))
        # Pair each row with later rows in a single-block tile, otherwise with the other block.
        is_single_block = (
            tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
        )
        right_starts = np.where(
            is_single_block,
            row_indices + 1,
            np.repeat(block_offsets[1:], np.diff(block_offsets)),
        )
        n_candidates = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - right_starts
        bands = self.minhash.bands(
            to_byte_buffer(tiles["signature"].combine_chunks())[0]
        )
        source_band = tiles["band"].to_numpy()
        for start, stop in split_ranges_by_size(n_candidates, _PAIRS_PER_BATCH):
            left = np.repeat(row_indices[start:stop], n_candidates[start:stop])
            right = concat_ranges(right_starts[start:stop], n_candidates[start:stop])
            yield self.minhash.prune(bands, left, right, source_band[left])

    def _thin_out(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, _TILE_KEYS):
            has_candidate = np.zeros(len(tiles), bool)
            for left, right in self._survivors(tiles):
                has_candidate[left] = has_candidate[right] = True
            yield from tiles.filter(has_candidate).to_batches()

    def _links(self, tiles: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and similarity of the pairs that meet the threshold."""
        sets = ShingleSets.of(tiles["text"].combine_chunks(), self.shingle_words)
        left, right = map(np.concatenate, zip(*self._survivors(tiles)))
        tile_ranges = pairwise(left.searchsorted(group_offsets(tiles, _TILE_KEYS)))
        jaccard = np.concatenate(
            [sets.jaccard(left[a:b], right[a:b]) for a, b in tile_ranges]
        )
        is_linked = jaccard >= self.threshold
        return left[is_linked], right[is_linked], jaccard[is_linked]

    def _summarise(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_tile_batches(batches):
            left, right, _ = self._links(tiles)
            ids = tiles["doc_id"].to_numpy()
            n_copies = tiles["n_copies"].to_numpy()
            n_links = np.zeros(len(tiles), np.int64)
            np.add.at(n_links, left, n_copies[right])
            np.add.at(n_links, right, n_copies[left])
            root_ids = _find_connected_components(ids, left, right)
            summary = pa.record_batch(
                {"doc_id": ids, "joined_to": root_ids, "n_links": n_links}
            )
            yield summary.filter(n_links > 0)

    def _list(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_tile_batches(batches):
            left, right, jaccard = self._links(tiles)
            min_ids, max_ids = np.sort(
                tiles["doc_id"].to_numpy()[np.stack([left, right])], axis=0
            )
            yield pa.record_batch(
                {"doc_id": min_ids, "other_id": max_ids, "jaccard": jaccard}
            )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using five-word shingles and a 0.8 threshold."""
    classes = JaccardJoin().classes(read_corpus(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def _select_texts(docs: DataFrame) -> DataFrame:
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def _select_sketched_rows(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the row that was sketched (lowest text hash) for each of the given ids."""
    matched = df.join(broadcast_if_small(ids), "doc_id", "left_semi")
    return top_n_per_group(matched, ["doc_id"], [F.xxhash64("text")], 1).drop("rank")


def _select_representatives(sketches: DataFrame) -> DataFrame:
    return materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("shingle_set", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")


def _iter_tile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        offsets = group_offsets(tiles, _TILE_KEYS)
        n_bytes = sum_segments(get_lengths(tiles["text"]), offsets)
        for start, stop in split_ranges_by_size(n_bytes, BLOCK_SIZE):
            yield tiles[offsets[start] : offsets[stop]]


def _find_connected_components(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest id in each row's connected component."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    root = np.arange(len(unique_ids))
    left, right = nodes[left], nodes[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return unique_ids[root[nodes]]
