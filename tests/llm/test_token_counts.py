"""Tests that incremental token counts match re-encoding the full text after edits."""

import random

from pyspark.sql import functions as F

from starmart.llm.token_counts import (
    EDITS_SCHEMA,
    SEGMENT_CHARS,
    apply_edits,
    with_token_tree,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    odd_rows,
    public_encoder,
    get_preserved_columns,
    vocabulary,
)
from tests.support import assert_same_rows, create_df, collect_rows

TEXT_FRAGMENTS = [*"ab's1.é语，\n\t\xa0", " ", " ", "  ", "'ll", " the"]


def n_tokens(text: str | None) -> int:
    return len(public_encoder().encode_ordinary(text or ""))


def apply_text_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    for position, length, replacement in edits:
        text = text[:position] + replacement + text[position + length :]
    return text


def test_two_rounds_of_random_edits_with_persisted_trees(spark, tmp_path):
    rng = random.Random(3)

    def make_random_text(*sizes: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice(sizes)))

    def make_random_edits() -> list[tuple[int, int, str]]:
        lengths = [0, 0, 1, 2, 5, 150, 2000]
        return [
            (rng.randrange(700), rng.choice(lengths), make_random_text(0, 1, 2, 5, 400))
            for _ in range(rng.randrange(12))
        ]

    rows = [
        (make_random_text(0, 3, 90, 500), make_random_edits(), make_random_edits())
        for _ in range(1500)
    ]
    docs_df = create_df(
        spark, f"text string, edits {EDITS_SCHEMA}, later {EDITS_SCHEMA}", rows
    )
    first_round_df = apply_edits(with_token_tree(docs_df, vocabulary()), vocabulary())
    first_round_df.write.parquet(str(tmp_path / "once"))
    second_round_df = apply_edits(
        spark.read.parquet(str(tmp_path / "once")), vocabulary(), edits="later"
    )

    actual = collect_rows(second_round_df.select("text", "n_tokens", "token_tree"))
    expected_texts = [
        apply_text_edits(original, first + second) for original, first, second in rows
    ]
    assert_same_rows(
        [row[:2] for row in actual], [(text, n_tokens(text)) for text in expected_texts]
    )
    for sums in (sums for *_, tree in actual for sums in tree.values()):
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_counts_edge_case_rows_and_reencodes_only_edited_segments(spark):
    counts_df = with_token_tree(create_documents_df(spark, odd_rows()), vocabulary())
    edit_columns = {
        "before": F.col("n_tokens"),
        "edits": F.expr("array((500, 3, ' new '))"),
    }
    result_df = apply_edits(counts_df.withColumns(edit_columns), vocabulary())
    actual = collect_rows(
        result_df.select("doc_id", "before", "n_tokens", "encoded_chars")
    )
    expected = [
        (
            doc_id,
            n_tokens(text),
            n_tokens(apply_text_edits(text or "", [(500, 3, " new ")])),
        )
        for doc_id, text in odd_rows()
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(row[3] for row in actual) < 3 * SEGMENT_CHARS
    assert get_preserved_columns(counts_df) == set(CONFLICTING_COLUMNS) - {
        "n_tokens",
        "token_tree",
    }
    assert with_token_tree(create_documents_df(spark, []), vocabulary()).collect() == []


def test_handles_invalid_edits_and_missing_or_stale_trees(spark):
    cases = [
        ("fits", None, "one two"),
        ("fits", [None, (None, 3, "x")], "one two"),
        ("fits", [(3, None, "!"), (0, 1, None)], "ne! two"),
        ("fits", [(-2, 3, "N"), (99, 5, "?"), (2, -4, "-")], "Nn-e two?"),
        ("missing", [(0, 3, "ten")], "ten two"),
        ("stale", [], "one two three"),
    ]
    rows = [("one two", tree_state, edits) for tree_state, edits, _ in cases]
    docs_df = create_df(spark, f"text string, tree string, edits {EDITS_SCHEMA}", rows)
    corrupted_df = with_token_tree(docs_df, vocabulary()).withColumns(
        {
            "token_tree": F.expr("if(tree = 'missing', NULL, token_tree)"),
            "text": F.expr("if(tree = 'stale', 'one two three', text)"),
        }
    )
    result_df = apply_edits(corrupted_df, vocabulary()).select("text", "n_tokens")
    assert_same_rows(result_df, [(text, n_tokens(text)) for *_, text in cases])
