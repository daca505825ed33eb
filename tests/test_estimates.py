"""Approximate and sampled jobs against exact brute-force answers."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from postlake.plans import community_analytics as CA
from postlake.plans import post_analytics as PA
from postlake.schemas import LISTING_CAPTURES
from postlake.session import work_dir
from tests.oracle import duck


def test_approx_distinct_authors_within_bound(spark, sf):
    got = {(r.community, r.month): (r.authors_est, r.rows) for r in CA.approx_distinct_authors(spark, sf).collect()}
    exact = duck(sf).sql("""
        SELECT community, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
               count(DISTINCT author.name) AS n, count(*) AS rows
        FROM listing_captures GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for community, month, n, rows in exact:
        est, got_rows = got[(community, month)]
        assert got_rows == rows
        assert abs(est - n) <= max(2, 0.05 * n)


def test_approx_quantiles_rank_error(spark, sf):
    got = {r.community: r for r in CA.approx_score_quantiles(spark, sf).collect()}
    rows = duck(sf).sql("SELECT post_id, max(community), max(score) FROM listing_captures GROUP BY ALL").fetchall()
    scores = defaultdict(list)
    for _, c, s in rows:
        scores[c].append(s)
    for c, vals in scores.items():
        n = len(vals)
        r = got[c]
        assert r.posts == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            below = sum(x < v for x in vals)
            at_most = sum(x <= v for x in vals)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_stratified_sample_sizes_and_determinism(spark, sf):
    a = CA.stratified_post_sample(spark, sf, k=100, seed=5)
    b = CA.stratified_post_sample(spark, sf, k=100, seed=5)
    posts = duck(sf).sql("SELECT community, count(DISTINCT post_id) FROM listing_captures GROUP BY ALL").fetchall()
    sizes = {r["community"]: r["count"] for r in a.groupBy("community").count().collect()}
    assert sizes == {c: min(100, n) for c, n in posts}
    assert sorted(a.select("post_id").collect()) == sorted(b.select("post_id").collect())
    assert a.select("post_id").distinct().count() == a.count()


def test_sessions_split_after_more_than_six_hours(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = sorted((r.author, r.session_start, r.session_end, r.posts)
                 for r in CA.author_posting_sessions(spark, base).collect())
    rows = duck(base).sql(CA.AUTHOR_POSTING_SESSIONS_SQL).fetchall()
    want = sorted((a, s, e, p) for a, s, e, p, _ in rows)
    assert got == want


def test_session_gap_of_exactly_six_hours_stays(spark, tmp_path):
    from postlake.schemas import LISTING_CAPTURES
    t0 = 1_700_000_000
    # Made-up posts of one invented author: gaps of exactly 6 h, then 6 h + 1 s.
    times = [t0, t0 + 6 * 3600, t0 + 12 * 3600 + 1]
    rows = [(f"p{i}", i, "demo", dt.date(2024, 1, 1), 1, "t", 1, "u", {"name": "ann"}, 0, float(t),
             None, 0.5, True, 0, False, None, 1, dt.datetime(2024, 1, 1)) for i, t in enumerate(times)]
    spark.createDataFrame(rows, LISTING_CAPTURES).write.parquet(str(tmp_path / "listing_captures.parquet"))
    got = sorted((r.posts, r.communities) for r in CA.author_posting_sessions(spark, str(tmp_path)).collect())
    assert got == [(1, 1), (2, 1)]


def test_stratified_sample_is_uniform(spark):
    from collections import Counter
    # Made-up post ids in two invented communities.
    rows = [(f"p{i}", "big") for i in range(300)] + [(f"s{i}", "small") for i in range(40)]
    posts = spark.createDataFrame(rows, "post_id string, community string")
    seeds = 30
    counts = Counter()
    for seed in range(seeds):
        picked = CA.stratified_sample(posts, 100, seed).collect()
        per = Counter(r.community for r in picked)
        assert per == {"big": 100, "small": 40}
        counts.update(r.post_id for r in picked if r.community == "big")
    # Each post of the big community is picked with probability 1/3 per seed.
    observed = [counts.get(f"p{i}", 0) for i in range(300)]
    expected = seeds / 3
    chi2 = sum((o - expected) ** 2 / expected for o in observed)
    # 299 degrees of freedom: mean 299, standard deviation about 24.5.
    assert chi2 < 299 + 5 * 24.5


def test_listing_of_equal_scores_has_no_rank_correlation(spark):
    """Made-up listings: equal scores, falling scores, and one that is too short."""
    rows = [{"capture_id": c, "listing_rank": i, "community": "c", "snapshot_date": dt.date(2024, 1, 1), "score": score}
            for c, scores in enumerate([(5, 5, 5), (9, 4, 1), (1, 2)]) for i, score in enumerate(scores, 1)]
    base = work_dir(spark, "rank_correlation")
    spark.createDataFrame([tuple(r.get(f.name) for f in LISTING_CAPTURES) for r in rows], LISTING_CAPTURES).write.parquet(
        f"{base}/listing_captures.parquet")
    got = {r["capture_id"]: r["rho"] for r in PA.rank_score_correlation(spark, base).collect()}
    assert got.keys() == {0, 1} and got[0] is None and abs(got[1] + 1) < 1e-12
