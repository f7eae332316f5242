"""Run one corpus job on a data folder, and store its result as Parquet."""

import argparse

from starmart.llm.bpe import bpe_round_trip
from starmart.llm.html_extraction import page_texts
from starmart.llm.jaccard_join import near_duplicate_classes
from starmart.llm.language_id import document_languages
from starmart.llm.neighbours import nearest_embeddings
from starmart.llm.packing import packed_sequences
from starmart.llm.quality_classifier import document_quality
from starmart.llm.quality_rules import rule_verdicts
from starmart.llm.warc import warc_round_trip
from starmart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        warc_round_trip,
        page_texts,
        document_languages,
        document_quality,
        rule_verdicts,
        near_duplicate_classes,
        nearest_embeddings,
        bpe_round_trip,
        packed_sequences,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", help="folder with the corpus tables as <table>.parquet"
    )
    parser.add_argument("result_dir", help="new folder for the result")
    arguments = parser.parse_args()
    JOBS[arguments.job](build_session(), arguments.data_dir).write.parquet(
        arguments.result_dir
    )
