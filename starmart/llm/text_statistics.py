"""Text statistics used by the quality filter rules.

Words are delimited by ASCII whitespace, and lines by line feeds.

====================  =========================================================================
``n_words``           words
``word_chars``        code points in words
``n_symbols``         characters among ``#*$%&|<>``
``n_dup_lines``       non-blank lines that duplicate an earlier line
``n_repeat_words``    words in repeated 5-grams, including the first occurrence
``n_lines``           non-blank lines
``n_sentence_lines``  lines with sentence-ending punctuation
``n_letter_words``    words containing a letter
``n_plain_words``     alphabetic words with at most an initial capital and ordinary punctuation
``n_short_words``     plain words of at most three code points (a proxy for function words)
``n_upper_words``     all-uppercase words of two or more code points
``n_echo_words``      words identical to the preceding word
====================  =========================================================================
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from starmart.llm.blocks import (
    block_udf,
    concat_ranges,
    struct_array,
    sum_segments,
    sanitize_text,
)
from starmart.llm.words import GOLDEN_RATIO_64, Words

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_sentence_lines",
    "n_letter_words",
    "n_plain_words",
    "n_short_words",
    "n_upper_words",
    "n_echo_words",
]
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_PLAIN_WORD_PATTERN = (
    r"""^["'(¿¡«“„]?\pL[\p{Ll}\p{Lo}\pM'’-]*["')»”]?[.,;:!?]?["')»”]?$"""
)
_SENTENCE_END_PATTERN = re.compile(r"""[^.!?](?:[.!?]|。|…)(?:["')]|»|”)?$""".encode())


def text_statistics(spark: SparkSession, text: str = "text") -> Column:
    """Return a struct column of all ``STATISTICS`` for each full text. Null text yields zeros."""
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>"
    return block_udf(spark, _compute_statistics, return_type)(sanitize_text(text))


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    unique_words = words.spellings
    lengths = pc.utf8_length(unique_words)
    is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD_PATTERN)
    unique_word_stats = {
        "word_chars": lengths,
        "n_letter_words": pc.match_substring_regex(unique_words, r"\pL"),
        "n_plain_words": is_plain,
        "n_short_words": pc.and_(is_plain, pc.less_equal(lengths, 3)),
        "n_upper_words": pc.and_(
            pc.utf8_is_upper(unique_words), pc.greater(lengths, 1)
        ),
    }
    word_stats = {
        name: np.asarray(values)[words.codes]
        for name, values in unique_word_stats.items()
    }
    word_stats |= {
        "n_repeat_words": _flag_repeated_ngrams(words),
        "n_echo_words": _flag_repeated_words(words),
    }
    counts = {
        name: sum_segments(values, words.offsets) for name, values in word_stats.items()
    }
    text_stats = np.array(
        list(map(_count_lines, texts.cast(pa.large_binary()).to_pylist()))
    )
    counts |= zip(
        ["n_symbols", "n_lines", "n_dup_lines", "n_sentence_lines"], text_stats.T
    )
    counts["n_words"] = words.counts
    return struct_array(**{name: counts[name] for name in STATISTICS})


def _count_lines(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_sentence_lines = sum(
        bool(_SENTENCE_END_PATTERN.search(line.rstrip()[-8:])) for line in lines
    )
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return n_symbols, len(lines), len(lines) - len(set(lines)), n_sentence_lines


def _flag_repeated_ngrams(words: Words) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same text."""
    hashes, n_ngrams = words.windows(REPEAT_WINDOW)
    hashes += np.repeat(
        np.arange(len(n_ngrams), dtype=np.uint64) * GOLDEN_RATIO_64, n_ngrams
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = np.asarray(
        pc.is_in(
            hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        )
    )
    starts = concat_ranges(words.offsets[:-1], n_ngrams)[is_repeated]
    word_mask = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        word_mask[starts + shift] = True
    return word_mask


def _flag_repeated_words(words: Words) -> np.ndarray:
    equals_previous = np.diff(words.codes, prepend=-1) == 0
    equals_previous[words.offsets[:-1][words.counts > 0]] = False
    return equals_previous
