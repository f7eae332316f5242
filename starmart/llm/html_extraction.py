"""Extract the main text of web pages, removing boilerplate and comments.

Boosted trees score each DOM node on whether it contains main text. The output comes from the
highest-scoring selection in which ancestor and descendant labels are consistent. Each page is
parsed, scored and decoded in the task that reads it, so there is no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import (
    block_udf,
    list_array,
    matrix_to_lists,
    struct_array,
    sanitize_text,
)
from starmart.llm.boosting import BoostedTrees
from starmart.llm.corpus import read_corpus
from starmart.llm.dom_features import DomTrees
from starmart.llm.page_layouts import example_page


def generate_example_pages(spark: SparkSession, n_pages: int = 800) -> DataFrame:
    """Generate synthetic annotated pages with varied layouts in an ``html`` column."""
    udf = block_udf(
        spark, lambda seeds: pa.array(map(example_page, seeds.to_pylist())), "string"
    )
    return spark.range(n_pages).select(udf(F.col("id").cast("string")).alias("html"))


def fit_extractor(train_df: DataFrame, max_nodes: int = 60_000) -> BoostedTrees:
    """Train on an ``html`` column whose main text is annotated with the ``data-main`` attribute.

    A nested element can be excluded with ``data-main="no"``. The trees are fitted on at most
    ``max_nodes`` nodes, sampled by hash. A model fitted on empty input extracts nothing.
    """
    examples_udf = block_udf(
        train_df.sparkSession,
        _build_training_examples,
        "array<struct<features: array<float>, label: boolean>>",
    )
    html = sanitize_text("html")
    sample = (
        train_df.select(
            F.xxhash64(html).alias("page"), examples_udf(html).alias("nodes")
        )
        .select("page", F.posexplode_outer("nodes"))
        .orderBy(F.xxhash64("page", "pos"))
        .limit(max_nodes)
        .select("col.*")
        .toArrow()
    )
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(max(len(sample), 1), -1)
    )
    return BoostedTrees.fit(
        np.ascontiguousarray(features.T), sample["label"].to_numpy()
    )


def with_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add the main text of each full page, with one block per line in document order.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses
    to a single space. Null pages and pages without main text give an empty string, and nodes with
    a net score of zero are excluded. All rows, including duplicates, and all other columns are
    preserved; an existing ``output_col`` is replaced.
    """
    udf = block_udf(
        pages.sparkSession, lambda block: extract_main_texts(model, block), "string"
    )
    return pages.withColumn(output_col, udf(sanitize_text(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using a model trained on the synthetic layouts."""
    model = fit_extractor(generate_example_pages(spark))
    extracted_df = with_main_text(read_corpus(spark, data_dir, "pages"), model)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def extract_main_texts(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    """Extract the main text of each page in a block."""
    trees = DomTrees(pages.to_pylist())
    return pa.array(
        trees.texts(trees.decode(model.logits(trees.features()))), pa.string()
    )


def _build_training_examples(pages: pa.Array) -> pa.ListArray:
    trees = DomTrees(pages.to_pylist())
    nodes = struct_array(
        features=matrix_to_lists(trees.features().T), label=trees.labels()
    )
    return list_array(nodes, np.append(np.flatnonzero(trees.is_page), len(nodes)))
