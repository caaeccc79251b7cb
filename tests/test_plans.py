"""Physical-plan checks: no Python UDFs, no cartesian products, filters and column
pruning reach the scan, and per-genre top-k is limited before the shuffle."""

from __future__ import annotations

import pytest

from soundreel import jobs

BATCH_JOBS = [
    "genre_lookup", "genre_names", "genre_name_conflicts", "genre_cooccurrence", "genre_stats",
    "genre_timeline", "timeline_series", "top_movies", "rating_correlation", "rating_regression",
    "avg_track_count", "soundtrack_duration_by_genre", "composer_genre_credits", "top_composers",
    "genre_report", "genre_has_data", "formatted_genre_tiles", "titles_by_date", "count_album_ids",
    "album_popularity_changes", "album_enrichment", "upsert_changes", "ingest_rejects",
    "validate_search_responses", "validate_album_responses", "movie_input_quality", "search_outcomes",
    "album_track_count_mismatch", "albums_multi_title", "hit_rerun_duplicates", "hit_title_mismatch",
    "approx_albums_per_batch", "search_coverage_by_year", "movie_soundtrack_matches", "orphan_soundtracks",
    "unmatched_movies", "titles_multi_album", "title_case_variants", "top_soundtracks", "genre_top_albums",
    "yearly_soundtrack_trends", "pair_rating_correlation", "composer_profiles", "approx_top_composers",
    "approx_distinct_titles", "approx_rating_quantiles", "album_type_mix", "label_share_by_genre",
    "soundtrack_release_lag",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_slow_operators(name, spark, sf0001):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    # Rows meet in one task only after a partial aggregate has reduced each task to one row.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], f"{name} gathers rows into one task"


def test_date_range_is_pushed_into_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(jobs.titles_by_date(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(release_date,2025-01-01)" in pushed
    assert "LessThanOrEqual(release_date,2025-01-02)" in pushed
    assert "overview" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.genre_stats(spark, sf0001))
    schemas = [line.split("ReadSchema:")[1] for line in plan.split("\n") if "ReadSchema:" in line]
    movie_schema = next(s for s in schemas if "genre_ids" in s)
    for unused in ("overview", "title", "release_date", "original_language"):
        assert unused not in movie_schema


def test_top_k_is_limited_on_both_sides_of_the_shuffle(spark, sf0001):
    plan = _plan(jobs.top_movies(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_title_figures_aggregate_before_the_join(spark, sf0001):
    plan = _plan(jobs.avg_track_count(spark, sf0001))
    assert "partial_sum" in plan and "partial_count" in plan
