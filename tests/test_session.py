"""Written tables leave none of the shuffle files behind that they were made with."""

from __future__ import annotations

import os
import time
from pathlib import Path

from pyspark.sql import functions as F

from txnrisk.session import written


def shuffle_files(spark) -> set[Path]:
    """All shuffle files of a local session."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {Path(d, f) for top in folders for d, _, names in os.walk(top) for f in names if f.startswith("shuffle_")}


def test_shuffle_files_go_once_the_rows_are_written(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = shuffle_files(spark), spark.conf.get(key)
    rows = written(spark.range(10_000).repartition(7, F.col("id")), "numbers")
    for _ in range(50):
        if left := shuffle_files(spark) - before:
            time.sleep(0.1)
    assert not left
    assert rows.count() == 10_000 and spark.conf.get(key) == setting
