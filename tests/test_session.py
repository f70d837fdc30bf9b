"""Session helpers: the shared work folder and temporary settings."""

from __future__ import annotations

import os

from listingscope.plans.streams import stream_settings
from listingscope.session import LISTING_PARALLELISM, bounded_listing, run_dir, work_dir


def test_run_folders_are_new_each_time(spark):
    base = work_dir(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(base) and os.path.isdir(first)


def test_temporary_settings_are_restored(spark):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    provider_before = spark.conf.get(provider, None)
    with stream_settings(spark, 3, large_state=True):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get(provider).endswith("RocksDBStateStoreProvider")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get(provider, None) == provider_before
    listing_before = spark.conf.get(LISTING_PARALLELISM, None)
    with bounded_listing(spark):
        assert spark.conf.get(LISTING_PARALLELISM) == str(spark.sparkContext.defaultParallelism)
    assert spark.conf.get(LISTING_PARALLELISM, None) == listing_before
