"""Property tests (Hypothesis) on small generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from postlake.operators import curate as K

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1), min_size=1, max_size=30))
def test_normalized_scores_stay_in_range_and_keep_order(spark, scores):
    df = spark.createDataFrame([(i, str(s)) for i, s in enumerate(scores)], "i int, score string")
    row = K.score_bounds(df).first()
    out = [r.score_normalized for r in K.normalize_with(df, row.score_min, row.score_max).orderBy("i").collect()]
    if min(scores) == max(scores):
        assert all(v is None for v in out)
        return
    assert all(0.0 <= v <= 1.0 for v in out)
    pairs = sorted(zip(scores, out))
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    assert out[scores.index(min(scores))] == 0.0 and out[scores.index(max(scores))] == 1.0


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=3)), st.one_of(st.none(), st.text(max_size=3))),
                max_size=20))
def test_drop_incomplete_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "title string, url string")
    once = K.drop_incomplete(df)
    assert sorted(once.collect()) == sorted(K.drop_incomplete(once).collect())
    assert once.count() == sum(1 for t, u in rows if t is not None and u is not None)
