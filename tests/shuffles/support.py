"""Helpers for generating synthetic song plays and collecting shuffle metrics."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tests.support import NOON_MS, configured, make_event, make_song

N_PLAYS = 4000


@dataclass
class ShuffleMetrics:
    """Total shuffle records and bytes written by the stages in a `metered` block."""

    rows: int = 0
    size: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Collect shuffle write metrics for a block, with automatic broadcast joins disabled."""

    def get_stage_metrics() -> dict[int, tuple[int, int]]:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        # Spark evicts skipped stages from the status store first; they wrote no shuffle data.
        retained_stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        stage_attempts = map(status_store.lastStageAttempt, retained_stage_ids)
        return {
            s.stageId(): (s.shuffleWriteRecords(), s.shuffleWriteBytes())
            for s in stage_attempts
        }

    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    status_store = jvm_context.statusStore()
    shuffle_metrics = ShuffleMetrics()
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield shuffle_metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    shuffle_metrics.rows, shuffle_metrics.size = map(
        sum, zip(*get_stage_metrics().values())
    )


def make_catalogue(n_songs: int = 200) -> list[dict]:
    """Generate songs with unique titles and IDs."""
    return [make_song(title=f"Tune {i}", song_id=f"S{i}") for i in range(n_songs)]


def make_skewed_plays() -> list[dict]:
    """Generate one play per second across 20 users, with 95% of plays on the first five songs."""
    return [
        make_event(
            ts=NOON_MS + 1000 * i,
            song=f"Tune {i % 5 if i % 20 else i // 20}",
            userid=str(i % 20),
            useragent=hashlib.sha512(str(i).encode()).hexdigest(),
        )
        for i in range(N_PLAYS)
    ]
