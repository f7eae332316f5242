"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last only filter ``docs`` and preserve
its columns, regardless of their names. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.corpus import is_held_out, read_corpus
from starmart.llm.jaccard_join import JaccardJoin
from starmart.llm.packing import pack_documents
from starmart.llm.quality_classifier import fit_quality_model
from starmart.llm.quality_rules import filter_by_rules
from starmart.llm.vocabulary import Vocabulary
from starmart.storage.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.5 on a quality model trained without held-out labels.

    Null text is scored as an empty string, and identical texts are kept or dropped together. If
    there are no labels, all documents are kept.
    """
    model = fit_quality_model(
        docs, read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return docs.filter(model.score(spark) >= 0.5)


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the weighted quality rules classify as more likely good than bad.

    Documents with null text or fewer than ten words are dropped. Identical texts are kept or
    dropped together.
    """
    return filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each cluster.

    Rows with a null ID or no words are not clustered and are always kept.
    """
    return JaccardJoin().keep_one_per_class(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences. Null text yields only an end-of-text token."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_by_rules),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
