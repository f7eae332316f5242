"""Approximate nearest neighbour search by inner product.

Vectors are hash-partitioned by id into shards of bounded size, and a task builds a forest of
random-projection trees for each shard (``projection_forest``). Queries are replicated to every
shard in blocks. Each shard scores its leaf candidates exactly and returns its top k, which are
then merged per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.blocks import lists_to_matrix, prepare_workers
from starmart.llm.corpus import read_corpus
from starmart.llm.projection_forest import Forest
from starmart.operators.ranking import top_n_per_group
from starmart.storage.scratch import materialize

_INDEX_SCHEMA = "shard bigint, width int, n_vectors bigint, budget bigint, recall double, forest binary"
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    n_trees: int = 48,
    leaf_size: int = 48,
    shard_vectors: int = 32_768,
) -> DataFrame:
    """Index the valid (``vec_id``, ``embedding``) rows and return one row per forest.

    Each forest is calibrated against brute force to find how many leaves (``budget``) a search must
    visit to reach the target ``recall`` at ``k``. The index can be stored and searched later.

    Vectors that are null, empty or all zero, or that have a null id or a null or non-finite
    component, are excluded. Duplicate ids keep the lexicographically smallest vector. Vectors of
    different dimensions are never compared. Other columns are ignored.
    """
    valid_vectors = _select_valid_vectors(vectors)
    n_shards = max(1, math.ceil(valid_vectors.count() / shard_vectors))
    prepare_workers(vectors.sparkSession)

    def index_shard(rows: pa.Table) -> pa.Table:
        matrix = _to_float64_matrix(rows, rows["width"][0].as_py())
        forest = Forest.grow(rows["vec_id"].to_numpy(), matrix, n_trees, leaf_size)
        forest.calibrate(k, recall)
        stats = {
            "n_vectors": [len(rows)],
            "budget": [forest.budget],
            "recall": [forest.recall],
        }
        keys = {name: rows[name][:1] for name in ("shard", "width")}
        return pa.table({**keys, **stats, "forest": [forest.to_bytes()]})

    shards = valid_vectors.withColumn("shard", _dealt(n_shards)).groupBy(
        "shard", "width"
    )
    return materialize(shards.applyInArrow(index_shard, _INDEX_SCHEMA))


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, block_queries: int = 20_000
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries follow the same schema and validation rules as indexed vectors, and never match their
    own id. The score is the exact inner product in double precision. Ranks start at 1, with ties
    broken by lowest id. If there are fewer than ``k`` candidates, all are returned, so an empty
    index gives no rows. A task holds one shard and at most about ``block_queries`` queries.
    """
    spark = index.sparkSession
    prepare_workers(spark)
    valid_queries = _select_valid_vectors(queries)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    min_blocks = math.ceil(spark.sparkContext.defaultParallelism / n_shards)
    n_blocks = max(min_blocks, math.ceil(valid_queries.count() / block_queries))

    def group_by_tile(df: DataFrame):
        tiles = df.withColumn(
            "tile", (F.col("shard") * n_blocks + F.col("block")).cast("int")
        )
        return tiles.repartitionById(n_shards * n_blocks, "tile").groupBy("tile")

    forests = index.select(
        "shard", "width", "forest", _explode_partition_ids(n_blocks).alias("block")
    )
    blocks = valid_queries.withColumn("block", _dealt(n_blocks)).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    tiles = group_by_tile(forests).cogroup(group_by_tile(blocks))
    hits = tiles.applyInArrow(
        lambda left, right: _search(left, right, k), from_arrow_schema(_HITS_SCHEMA)
    )
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the 20 nearest to each id divisible by ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.where(F.col("vec_id") % query_every == 0)
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid vector per id, preserving float32 to halve storage and shuffle size."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    return materialize(
        vectors.select(F.col("vec_id").cast("bigint"), embedding)
        .where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .where("forall(embedding, x -> abs(x) < double('Infinity'))")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding"))
    )


def _to_float64_matrix(rows: pa.Table, width: int) -> np.ndarray:
    return lists_to_matrix(rows["embedding"], width).astype(np.float64, copy=False)


def _dealt(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search(forests: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    hits = [_HITS_SCHEMA.empty_table()]
    for width, forest_bytes in zip(
        forests["width"].to_pylist(), forests["forest"].to_pylist()
    ):
        matching_queries = queries.filter(pc.field("width") == width)
        if not len(matching_queries):
            continue
        forest, query_ids = (
            Forest.from_bytes(forest_bytes),
            matching_queries["vec_id"].to_numpy(),
        )
        queries_with_ids = zip(_to_float64_matrix(matching_queries, width), query_ids)
        ids, scores = zip(
            *(forest.search(query, k, query_id) for query, query_id in queries_with_ids)
        )
        hit_query_ids = np.repeat(query_ids, list(map(len, ids)))
        hits.append(
            pa.table(
                [hit_query_ids, np.concatenate(ids), np.concatenate(scores)],
                _HITS_SCHEMA,
            )
        )
    return pa.concat_tables(hits)
