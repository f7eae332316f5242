"""Synthetic texts and DataFrames for testing the corpus operators."""

import base64
import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import tiktoken
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.vocabulary import DEFAULT_RANK_FILE, SPLIT_PATTERN, Vocabulary
from tests.support import create_df

SYLLABLES = {
    "aa": "th er on an re he in ed nd ing ly".split(),
    "bb": "sch ung ei ü ver keit ch ß ge zu".split(),
    "cc": "да ни ко ст ов пр ть ий ре ла".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    *"_key a.b band block count hash kept lang_pred n_tokens n_words original".split(),
    *"payload rank row score serial sha1 shard token_ids token_tree width".split(),
]
# Short texts that exercise the edge cases of the pre-tokenizer's split pattern.
EDGE_CASE_TEXTS = strategies.lists(
    strategies.sampled_from(
        [
            *"ab'sé1.!语😀\n\t\r\x00\x1c\x85\xa0\N{EM SPACE}",
            " ",
            " ",
            "  ",
            "'ll",
            " the",
            "aaa",
        ]
        # A letter added in Unicode 16, plus a letter and a digit added after it.
        + ["\u1c89", "\U000323b0", "\U00011de0"]
    ),
    max_size=30,
).map("".join)


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1])[0]
        for _ in range(n_words)
    )
    return "".join(words).rstrip(",. \n") + "."


def make_low_quality_text(seed: int) -> str:
    """Generate text with one of four deliberate quality defects."""
    words = prose(seed, 60).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word * 2 for word in words),
        " ".join(word for word in words[:4] for _ in range(15)),
    ][seed % 4]


@cache
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) edge cases: null, empty, blank, duplicate row or text, and multi-block."""
    duplicate_row = (5, prose(5, 40))
    wordless_rows = [(1, None), (2, ""), (3, " \n\t"), (4, "12 + 3")]
    return [
        *wordless_rows,
        duplicate_row,
        duplicate_row,
        (6, duplicate_row[1]),
        (None, prose(7, 30)),
        (8, prose(8, 200_000)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable, schema: str = "doc_id long, text string"
):
    """Create a DataFrame with extra columns whose names conflict with those the operators use."""
    return create_df(spark, schema, rows).select(
        "*", *(F.lit("own").alias(n) for n in CONFLICTING_COLUMNS)
    )


def get_preserved_columns(result: DataFrame) -> set[str]:
    """Return the conflicting columns that still hold their original values."""
    values = result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    return {name for name, value in zip(CONFLICTING_COLUMNS, values) if value == "own"}


@cache
def vocabulary() -> Vocabulary:
    """Load the default vocabulary."""
    return Vocabulary.load()


@cache
def public_encoder() -> tiktoken.Encoding:
    """Build a reference tiktoken encoder for the default vocabulary."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    return build_reference_encoder(
        {base64.b64decode(token): int(n) for token, n in map(bytes.split, lines)}
    )


def build_reference_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a reference tiktoken encoder from the given merge ranks."""
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
