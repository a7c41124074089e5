"""Session settings for running the pipeline over large inputs.

Pass the result to ``SparkSession.builder.config(map=...)`` when the session
is created. Shuffle partitions start high and adaptive execution coalesces
small ones and splits skewed ones at run time, so one setting serves months
of very different sizes.
"""

from __future__ import annotations

# Target bytes per shuffle partition after adaptive coalescing, and per scan split.
PARTITION_BYTES = 256 * 1024 * 1024


def recommended_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` of Parquet on ``total_cores`` cores.

    The initial shuffle partition count allows one partition per 128 MiB of
    input (at least three per core); adaptive execution then merges them to
    about ``PARTITION_BYTES`` each.
    """
    per_input = input_bytes // (128 * 1024 * 1024) + 1
    shuffle_partitions = max(3 * total_cores, per_input)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
