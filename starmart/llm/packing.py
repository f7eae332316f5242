"""Best-fit packing of documents into training sequences of several permitted lengths.

Only a document that exceeds the greatest length is cut. The pieces are dealt by hash into shards
of bounded size, and each shard is packed longest piece first. Open sequences of all lengths
compete for a piece, and the one with the least room to spare gets it. If none has room, the
length that costs least per token is opened. At the end every sequence shrinks to the cheapest
length that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import prepare_workers
from starmart.llm.bpe import with_token_count
from starmart.llm.corpus import read_corpus
from starmart.llm.vocabulary import Vocabulary
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize

PIECES_PER_SHARD = 10_000
_PLACEMENT_SCHEMA = (
    "doc_id bigint, first_token bigint, n_tokens int, sequence_id bigint, position int, "
    "capacity int"
)


def training_cost(
    length: int, overhead: int = 128, attention_span: int = 24_576
) -> float:
    """Return a sequence's cost in tokens: fixed overhead plus length plus quadratic attention.

    ``attention_span`` is the length at which attention costs as much as all other layers, about
    six times a transformer's hidden size.
    """
    return overhead + length + length**2 / attention_span


DEFAULT_COSTS = MappingProxyType(
    {n: training_cost(n) for n in (512, 1024, 2048, 4096, 8192)}
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, costs: Mapping[int, float] = DEFAULT_COSTS
) -> DataFrame:
    """Pack all tokens of each ``text``, followed by an end-of-text token.

    A null or empty text yields only that token. See ``pack_lengths`` for the output schema.
    """
    token_counts_df = with_token_count(docs.select("doc_id", "text"), vocabulary)
    return pack_lengths(
        token_counts_df.withColumn("n_tokens", F.col("n_tokens") + 1), costs
    )


def pack_lengths(
    lengths_df: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign documents, given as ``doc_id`` and ``n_tokens``, to sequences.

    ``costs`` maps each allowed length to the cost of one such sequence. The result has one row
    per chunk: ``n_tokens`` tokens of ``doc_id``, starting at ``first_token``, are placed at
    ``position`` in ``sequence_id``, whose length is ``capacity``.

    Rows with a null or duplicate id are packed normally, and rows with a null or zero token count
    produce no chunks. Other columns are ignored. Ties are broken by ascending id, so with unique
    ids the result does not depend on row order or partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "packing needs at least one permitted length, and only positive ones"
        )
    costs, max_length = dict(costs), max(costs)
    docs = materialize(
        lengths_df.select(
            F.col("doc_id").cast("bigint"),
            F.col("n_tokens").cast("bigint"),
            F.monotonically_increasing_id().alias("serial"),
        )
    ).filter("n_tokens > 0")
    n_chunks = docs.agg(F.sum(F.ceil(F.col("n_tokens") / max_length))).first()[0] or 1
    n_shards = math.ceil(n_chunks / shard_pieces)

    # Salt rows with duplicate ids to avoid skewing a single shard.
    duplicate_ids_df = docs.groupBy("doc_id").count().filter("count > 1")
    salt = F.when(F.col("count").isNotNull(), F.col("serial"))
    chunk_starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(max_length))
    chunks_df = (
        lookup_join(docs, duplicate_ids_df, ["doc_id"], "left")
        .withColumn("first_token", F.explode(chunk_starts))
        .select(
            "doc_id",
            "first_token",
            F.expr(f"int(least(n_tokens - first_token, {max_length})) AS n_tokens"),
            F.pmod(F.xxhash64("doc_id", "first_token", salt), F.lit(n_shards)).alias(
                "shard"
            ),
        )
    )
    prepare_workers(lengths_df.sparkSession)
    return chunks_df.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs), _PLACEMENT_SCHEMA
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 tokens and return the placements."""
    return pack_documents(
        read_corpus(spark, data_dir, "documents"), Vocabulary.load(rank_file)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack chunks in input order and return each one's sequence id, position and capacity."""
    open_sequences: list[tuple[int, int]] = []
    used_tokens: list[int] = []
    placements = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            free_space, seq_id = open_sequences.pop(best_fit_index)
        else:
            free_space, seq_id = _choose_sequence_length(
                costs, size, remaining_tokens
            ), len(used_tokens)
            used_tokens.append(0)
        placements.append((seq_id, used_tokens[seq_id]))
        used_tokens[seq_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, seq_id))
    capacities = [
        _choose_sequence_length(costs, n_tokens, n_tokens) for n_tokens in used_tokens
    ]
    return [(seq_id, position, capacities[seq_id]) for seq_id, position in placements]


def _choose_sequence_length(
    costs: Mapping[int, float], min_length: int, n_tokens: int
) -> int:
    """Return the length >= ``min_length`` that is cheapest per token with ``n_tokens`` to pack."""
    return min(
        (cost / min(n, n_tokens), n) for n, cost in costs.items() if n >= min_length
    )[1]


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    chunks = shard.drop_columns("shard").sort_by(
        [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("first_token", "ascending"),
        ]
    )
    seq_ids, positions, capacities = zip(
        *pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    id_offset = shard["shard"][0].as_py() << 32
    return (
        chunks.append_column("sequence_id", pa.array([id_offset + n for n in seq_ids]))
        .append_column("position", pa.array(positions, pa.int32()))
        .append_column("capacity", pa.array(capacities, pa.int32()))
    )
