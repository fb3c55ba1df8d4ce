"""Test helper for counting the Spark jobs that a call triggers."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call `func` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
