"""User segments: each user is nearest to the own segment's mean. Small users are made up for the test."""

import numpy as np
import pytest

from eventide.plans import profiles, purchases, segments


def test_users_are_nearest_to_their_own_mean(spark, small_dir):
    shares = segments.attribute_shares(purchases.user_attribute_histogram(spark, small_dir))
    rows = segments.segment_users(shares).collect()
    values = sorted({v for r in rows for v in r.shares})
    points = np.array([[r.shares.get(v, 0) for v in values] for r in rows])
    own = np.array([r.segment for r in rows])
    assert set(own) == set(range(8)) and np.allclose(points.sum(axis=1), 1)
    means = np.array([points[own == s].mean(axis=0) for s in range(8)])
    apart = np.linalg.norm(points[:, None] - means[None], axis=2)
    assert (apart[np.arange(len(own)), own] > apart.min(axis=1) + 1e-9).mean() <= 0.02


def test_few_different_users(spark):
    rows = [("a", "department_id", "3", 2), ("b", "department_id", "3", 9), ("c", "department_id", "4", 1), ("d", "aisle_id", "4", 1)]
    histogram = spark.createDataFrame(rows, "user_id string, attr string, value string, cnt long")
    found = {r.user_id: r.segment for r in segments.segment_users(segments.attribute_shares(histogram)).collect()}
    assert set(found) == {"a", "b", "c"} and found["a"] == found["b"] != found["c"]
    described = segments.describe_segments(segments.segment_users(segments.attribute_shares(histogram))).collect()
    assert sorted((r.n_users, r.value, r.mean_share) for r in described) == [(1, "4", 1.0), (2, "3", 1.0)]
    assert segments.segment_users(segments.attribute_shares(histogram.limit(0))).collect() == []


@pytest.mark.parametrize("job", [segments.shopper_segments, profiles.profile_refresh_publish])
def test_purchases_are_counted_once(spark, small_dir, monkeypatch, job):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            seen.add(len(rows))
            yield rows

    histogram = purchases.user_attribute_histogram(spark, small_dir)
    monkeypatch.setattr(purchases, "user_attribute_histogram", lambda *_: histogram.mapInPandas(count, histogram.schema))
    job(spark, small_dir).collect()
    assert seen.value == histogram.count()
