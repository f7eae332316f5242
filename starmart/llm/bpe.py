"""Byte-level BPE encoding and decoding of text columns.

Each task deduplicates the pre-tokens in a large block of the corpus, applies the merges to all of
them at once (``merge_replay``) and reassembles the results per text. There is no shuffle, and
only the vocabulary is broadcast.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from starmart.llm.blocks import (
    block_udf,
    to_byte_buffer,
    from_byte_buffer,
    get_lengths,
    list_array,
    sizes_to_offsets,
    struct_array,
    sum_segments,
    sanitize_text,
)
from starmart.llm.corpus import read_corpus
from starmart.llm.merge_replay import encode_words
from starmart.llm.vocabulary import SPLIT_PATTERN, Vocabulary, compile_tokenizer_pattern

# Maximum bytes of text per merge replay. Larger values are faster but use more memory.
REPLAY_BYTES = 16 << 20

_PRE_TOKEN_PATTERN = compile_tokenizer_pattern(SPLIT_PATTERN)


def with_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each full text, matching tiktoken without special tokens.

    Null and empty texts give an empty list. All rows, including duplicates, and all other columns
    are preserved; an existing ``output_col`` is replaced. Letter and number classes follow
    Unicode 16.
    """
    return docs.withColumn(
        output_col, token_ids(docs.sparkSession, vocabulary, text_col)
    )


def token_ids(
    spark: SparkSession, vocabulary: Vocabulary, text_col: str = "text"
) -> Column:
    """Return the ``with_token_ids`` column. A chained ``block_udf`` runs in the same worker."""
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    udf = block_udf(
        spark, lambda texts: encode(vocab_bc.value, texts), "array<int>", REPLAY_BYTES
    )
    return udf(sanitize_text(text_col))


def with_token_count(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Like ``with_token_ids``, but add only the token count."""
    spark = docs.sparkSession
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    count_udf = block_udf(
        spark,
        lambda texts: pa.array(count_tokens(vocab_bc.value, texts)),
        "bigint",
        REPLAY_BYTES,
    )
    return docs.withColumn(output_col, count_udf(sanitize_text(text_col)))


def with_decoded_bytes(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes of each token id list. The bytes may end mid-character.

    The result is null if the list is null or contains a null or unknown id. All rows and all
    other columns are preserved; an existing ``output_col`` is replaced.
    """
    spark = df.sparkSession
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    decode_udf = block_udf(
        spark, lambda id_lists: decode(vocab_bc.value, id_lists), "binary"
    )
    return df.withColumn(output_col, decode_udf(ids_col))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report checksums of the ids and the decoded bytes."""
    vocabulary = Vocabulary.load(rank_file)
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    checksum_udf = block_udf(
        spark,
        lambda ids: _compute_checksums(ids, decode(vocab_bc.value, ids)),
        "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>",
    )
    summary = checksum_udf(token_ids(spark, vocabulary)).alias("summary")
    docs = read_corpus(spark, data_dir, "documents")
    return docs.select("doc_id", summary).select("doc_id", "summary.*")


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode a block of texts as token id lists."""
    chunks, offsets = _split_into_chunks(texts)
    ids = _encode_chunks(vocabulary, chunks.dictionary).take(chunks.indices)
    return list_array(ids.values.cast(pa.int32()), ids.offsets.to_numpy()[offsets])


def count_tokens(vocabulary: Vocabulary, texts: pa.Array) -> np.ndarray:
    """Count the tokens of each text in a block."""
    chunks, offsets = _split_into_chunks(texts)
    counts = get_lengths(_encode_chunks(vocabulary, chunks.dictionary))
    return sum_segments(counts[chunks.indices.to_numpy()], offsets)


def decode(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    """Decode a block of token id lists to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(ids < 0, vocabulary.none, np.minimum(ids, vocabulary.none))
    tokens = vocabulary.tokens.take(ids)
    offsets = sizes_to_offsets(get_lengths(id_lists))
    data, token_offsets = to_byte_buffer(tokens.fill_null(b""))
    all_ids_known = (
        sum_segments(tokens.is_null().to_numpy(zero_copy_only=False), offsets) == 0
    )
    decoded = from_byte_buffer(data, token_offsets[offsets]).cast(pa.binary())
    return pc.if_else(pc.and_(id_lists.is_valid(), all_ids_known), decoded, None)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently encodable chunks and return them with per-text offsets."""
    data, offsets = to_byte_buffer(texts)
    boundaries = _find_safe_boundaries(data, offsets)
    return from_byte_buffer(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(offsets)


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous pre-token boundaries.

    A pre-token always starts at a space or line feed followed by a visible character, and always
    ends after a run of letters. Splitting wherever this can be detected from the raw bytes means
    the split regex only has to run on the distinct chunks.
    """
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_visible = (data > ord(" ")) & (data != 0xC2) & (data - 0xE1 > 2)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_chunks(vocabulary: Vocabulary, chunks: pa.Array) -> pa.ListArray:
    """Pre-tokenize the chunks that are not a single word, then encode all chunks in one batch."""
    chunks = chunks.cast(pa.large_string())
    is_word = pc.match_substring_regex(chunks, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    matches = map(_PRE_TOKEN_PATTERN.findall, chunks.filter(~is_word).to_pylist())
    splits = pa.array(matches, pa.list_(pa.large_string()))
    ids = encode_words(
        vocabulary, pa.concat_arrays([chunks.filter(is_word), splits.flatten()])
    )
    n_pre_tokens = np.r_[np.ones(is_word.sum(), np.int64), get_lengths(splits)]
    ids_by_chunk = list_array(
        ids.values, ids.offsets.to_numpy()[sizes_to_offsets(n_pre_tokens)]
    )
    original_order = (
        np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
    )
    return ids_by_chunk.take(original_order)


def _compute_checksums(ids: pa.ListArray, decoded: pa.Array) -> pa.StructArray:
    """Return token counts and SHA-256 digests of the ids (little-endian uint32) and the bytes."""

    def hash_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [hashlib.sha256(values[a:b]).hexdigest() for a, b in pairwise(offsets)]
        )

    offsets = sizes_to_offsets(get_lengths(ids))
    return struct_array(
        n_tokens=np.diff(offsets),
        ids_sha256=hash_segments(ids.flatten().to_numpy().astype("<u4"), offsets),
        decoded_sha256=hash_segments(*to_byte_buffer(decoded)),
    )
