"""Copies that jobs keep while they run."""

from pathlib import Path

from pyspark.sql import functions as F

from changefeed.session import SHUFFLE_CLEANUP, discard, staged


def _copies(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")) / "runs"
    return {p.name.rsplit("-", 1)[0]: p for p in root.glob("*")} if root.exists() else {}


def test_staged_copy_can_be_discarded_and_leaves_the_setting(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = staged(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count(), "discard-test")
    assert counts.count() == 7 and spark.conf.get(SHUFFLE_CLEANUP, None) == before
    assert _copies(spark)["discard-test"].exists()
    discard(counts)
    assert "discard-test" not in _copies(spark)
