"""Incremental token counting that avoids re-encoding a whole document after each edit.

Text is split into segments of whole pre-tokens, at boundaries where the split pattern depends only
on local context. A segment tree, stored in a column alongside the text, holds per-segment character
and token counts in its leaves and their sums in its internal nodes. Each edit locates the affected
segments by character offset, re-encodes only those, and updates their ancestors' sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import islice, zip_longest
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import block_udf, struct_array, sanitize_text
from starmart.llm.bpe import REPLAY_BYTES, count_tokens
from starmart.llm.vocabulary import Vocabulary, compile_tokenizer_pattern

SEGMENT_CHARS = 128
EDITS_SCHEMA = "array<struct<position: bigint, length: bigint, replacement: string>>"
TOKEN_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"

# There is always a pre-token boundary after a run of letters, and before the last whitespace
# preceding a non-whitespace character. Both need one character of lookbehind and two of lookahead.
_SEGMENT_PATTERN = compile_tokenizer_pattern(
    rf"(?s).{{1,{SEGMENT_CHARS}}}+.*?(?:(?=\s\S)|(?<=\p{{L}})(?!\p{{L}})|\Z)"
)
_BOUNDARY_LOOKAHEAD = 2


def with_token_tree(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` for each full text, and the ``token_tree`` required by ``apply_edits``.

    Null and empty texts have zero tokens. All rows, including duplicates, and all other columns
    are preserved. Existing ``n_tokens`` and ``token_tree`` columns are overwritten.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    tree_udf = block_udf(
        spark,
        lambda texts: _build_token_trees(broadcast_vocab.value, texts),
        TOKEN_TREE_SCHEMA,
        REPLAY_BYTES,
    )
    return _with_root_token_count(
        docs.withColumn("token_tree", tree_udf(sanitize_text(text)))
    )


def apply_edits(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", edits: str = "edits"
) -> DataFrame:
    """Apply edits to each text and incrementally update ``token_tree`` and ``n_tokens``.

    ``edits`` names a column of type ``EDITS_SCHEMA``. Each edit replaces ``length`` code points at
    the zero-based ``position`` in the result of the previous edit. ``encoded_chars`` reports how
    many characters were re-encoded.

    Ranges are clamped to the text. A null text, edit list, length or replacement is treated as
    empty, and edits with a null position are skipped. If the tree is null or does not match the
    text length, the full text is re-encoded. All rows, including duplicates, and all other columns
    are preserved. An existing ``encoded_chars`` column is overwritten.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    edit_udf = block_udf(
        spark,
        lambda *columns: _apply_edits_to_block(broadcast_vocab.value, *columns),
        f"struct<text: string, tree: {TOKEN_TREE_SCHEMA}, encoded_chars: bigint>",
        REPLAY_BYTES,
    )
    edit_result = edit_udf(
        sanitize_text(text), "token_tree", F.col(edits).cast(EDITS_SCHEMA)
    )
    column_to_field = {
        text: "text",
        "token_tree": "tree",
        "encoded_chars": "encoded_chars",
    }
    edited_docs = docs.withColumn("token_tree", edit_result).withColumns(
        {
            column: F.col("token_tree")[field_name]
            for column, field_name in column_to_field.items()
        }
    )
    return _with_root_token_count(edited_docs)


@dataclass
class _Document:
    """An editable text and its segment trees. The root is node 1; n has children 2n and 2n + 1."""

    text: str
    chars: list[int]
    tokens: list[int]
    # Modified segments that need re-encoding, keyed by leaf index.
    touched: dict[int, str] = field(default_factory=dict)

    def replace(self, position: int, length: int, replacement: str) -> None:
        old_text = self.text
        start = min(max(position, 0), len(old_text))
        end = min(max(position + length, start), len(old_text))
        first_leaf, region_start, _ = self._leaf_at(start - _BOUNDARY_LOOKAHEAD)
        last_leaf, _, region_end = self._leaf_at(min(end, len(old_text) - 1))
        region = old_text[region_start:start] + replacement + old_text[end:region_end]
        self.text = old_text[:start] + replacement + old_text[end:]

        segments = _SEGMENT_PATTERN.findall(region)
        n_missing_leaves = len(segments) - (last_leaf - first_leaf + 1)
        if n_missing_leaves == 1:
            segments[-2:] = [segments[-2] + segments[-1]]
        elif n_missing_leaves > 1:
            self._insert_leaves(last_leaf + 1, n_missing_leaves)
            last_leaf += n_missing_leaves
        for leaf, segment in zip_longest(
            range(first_leaf, last_leaf + 1), segments, fillvalue=""
        ):
            _set_leaf(self.chars, leaf, len(segment))
            self.touched[leaf] = segment

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf at ``position``, or the first leaf if negative."""
        n_leaves = len(self.chars) // 2
        node, start = 1, 0
        while node < n_leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - n_leaves, start, start + self.chars[node]

    def _insert_leaves(self, index: int, count: int) -> None:
        for tree in (self.chars, self.tokens):
            leaves = tree[len(tree) // 2 :]
            leaves[index:index] = [0] * count
            tree[:] = leaves
        self.touched = {
            leaf + count * (leaf >= index): segment
            for leaf, segment in self.touched.items()
        }
        nonempty_leaves = [leaf for leaf, n_chars in enumerate(self.chars) if n_chars]
        n_leaves = max([index + count - 1, *nonempty_leaves, *self.touched]) + 1
        self.chars, self.tokens = _build_sum_tree(
            self.chars[:n_leaves]
        ), _build_sum_tree(self.tokens[:n_leaves])


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    """Build a segment tree of sums, zero-padding the leaves to a power of two."""
    n_leaves = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = level = [*leaves, *[0] * (n_leaves - len(leaves))]
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        tree = level + tree
    return [0, *tree]


def _set_leaf(tree: list[int], leaf: int, value: int) -> None:
    node = len(tree) // 2 + leaf
    delta = value - tree[node]
    while node:
        tree[node] += delta
        node //= 2


def _build_token_trees(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    segments_per_text = [_SEGMENT_PATTERN.findall(text) for text in texts.to_pylist()]
    all_segments = pa.array(segments_per_text, pa.list_(pa.string())).flatten()
    token_counts = iter(count_tokens(vocabulary, all_segments).tolist())
    return _to_tree_structs(
        [_build_sum_tree(list(map(len, segments))) for segments in segments_per_text],
        [
            _build_sum_tree(list(islice(token_counts, len(segments))))
            for segments in segments_per_text
        ],
    )


def _apply_edits_to_block(
    vocabulary: Vocabulary, texts: pa.Array, trees: pa.StructArray, edits: pa.ListArray
) -> pa.StructArray:
    documents = list(map(_edit_document, texts.to_pylist(), trees, edits.to_pylist()))
    modified_segments = [
        segment for document in documents for segment in document.touched.values()
    ]
    token_counts = iter(
        count_tokens(vocabulary, pa.array(modified_segments, pa.string())).tolist()
    )
    for document in documents:
        for leaf in document.touched:
            _set_leaf(document.tokens, leaf, next(token_counts))
    return struct_array(
        text=pa.array([doc.text for doc in documents], pa.string()),
        tree=_to_tree_structs(
            [doc.chars for doc in documents], [doc.tokens for doc in documents]
        ),
        encoded_chars=pa.array(
            [sum(map(len, doc.touched.values())) for doc in documents]
        ),
    )


def _edit_document(
    text: str, tree: pa.StructScalar, edits: list[dict | None] | None
) -> _Document:
    sum_trees = (
        [part.values.to_numpy().tolist() for part in tree.values()]
        if tree.is_valid
        else None
    )
    if sum_trees and sum_trees[0][1] == len(text):
        document = _Document(text, *sum_trees)
    else:
        document = _Document("", _build_sum_tree([]), _build_sum_tree([]))
        document.replace(0, 0, text)
    for edit in edits or []:
        if edit and edit["position"] is not None:
            document.replace(
                edit["position"], edit["length"] or 0, edit["replacement"] or ""
            )
    return document


def _to_tree_structs(chars: list[list[int]], tokens: list[list[int]]) -> pa.StructArray:
    tree_type = pa.list_(pa.int32())
    return struct_array(
        chars=pa.array(chars, tree_type), tokens=pa.array(tokens, tree_type)
    )


def _with_root_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", F.col("token_tree")["tokens"][1].cast("bigint"))
