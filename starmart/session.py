"""SparkSession configuration for jobs run from the command line."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution enabled to handle skewed keys.

    Cluster size, credentials and ``spark.checkpoint.dir`` are left to ``spark-submit``.
    """
    builder = (
        SparkSession.builder.appName("starmart")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
        # Use a shuffled hash join to avoid sorting when every build-side partition fits in memory.
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        # The catalogue has millions of small files, and the default packs only 32 into each task.
        .config("spark.sql.files.openCostInBytes", "512k")
        # Recording the Python call site of every expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Loads and micro-batches repeat the same plans, so compile their generated code only once.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .config(map=options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
