"""Size-checked broadcasts: the same result on both sides of the size bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forumlake.operators.small import attach_small
from forumlake.plans import warehouse as W
from forumlake.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def test_site_lookup_same_above_and_below_the_bound(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts").select("id", "archive_id")
    archives = read_table(spark, odd_dir, "archives")
    small = W.lookup_archive_key(posts, keys=W.site_keys(archives))
    large = W.lookup_archive_key(posts, keys=W.site_keys(archives, max_rows=1))
    assert _rows(small) == _rows(large)
    doubled = archives.unionByName(archives.limit(1))
    for bound in (1, 10_000):
        with pytest.raises(ValueError):
            W.site_keys(doubled, max_rows=bound)


def test_attach_small_same_above_and_below_the_bound(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    stats = posts.groupBy("archive_id").agg(F.count(F.lit(1)).alias("n"))
    below = attach_small(posts.select("id", "archive_id"), stats, ["archive_id"])
    above = attach_small(posts.select("id", "archive_id"), stats, ["archive_id"], max_rows=1)
    assert _rows(below) == _rows(above)
