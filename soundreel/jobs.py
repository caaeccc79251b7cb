"""Runnable jobs: one function per query, each taking a session and a table root.

``root`` is the folder holding the source tables (``<root>/<name>.parquet``). Jobs
that write tables put them in a fresh folder under the session's
``spark.checkpoint.dir`` unless given an explicit output folder, and return the
written result read back, so the returned DataFrame never recomputes the job.
Jobs that take a ``genre_id`` answer for that genre alone, or for all without one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from soundreel.plans import (
    analytics,
    backfill,
    coverage,
    dashboard,
    genres,
    graphs,
    hits,
    ingest,
    matching,
    models,
    quality,
    refresh,
    relations,
    report,
    soundtracks,
)
from soundreel.streaming import queries as streaming
from soundreel.sources import Catalog, append_batch, new_run_dir, published, read_published, table_path, write_new_table, write_table, write_version
from soundreel.sources.schemas import ALBUM_HITS, ALBUMS


def _cat(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def _soundtracks(c: Catalog) -> DataFrame:
    """Soundtrack rows cleaned from the stored albums (a narrow projection)."""
    return relations.soundtrack_rows(c.albums)


def genre_lookup(spark: SparkSession, root: str, name: str = genres.DEFAULT_GENRE_NAME) -> DataFrame:
    return genres.genre_lookup(_cat(spark, root).genres, name)


def genre_names(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_names(_cat(spark, root).genres)


def genre_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_name_conflicts(_cat(spark, root).genres)


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return genres.genre_cooccurrence(c.movies, c.genres)


def genre_stats(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.genre_stats(*relations.of_genre(c.movies, c.genres, genre_id))


def genre_timeline(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.genre_timeline(*relations.of_genre(c.movies, c.genres, genre_id))


def timeline_series(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.timeline_series(*relations.of_genre(c.movies, c.genres, genre_id))


def top_movies(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.top_movies(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def rating_correlation(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.rating_correlation(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def rating_regression(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.rating_regression(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def avg_track_count(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.avg_track_count(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def soundtrack_duration_by_genre(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.soundtrack_duration_by_genre(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def composer_genre_credits(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.composer_genre_credits(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def top_composers(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return analytics.top_composers(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def genre_report(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return report.genre_report(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def genre_has_data(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return report.genre_has_data(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def formatted_genre_tiles(spark: SparkSession, root: str, genre_id: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return report.formatted_genre_tiles(*relations.of_genre(c.movies, c.genres, genre_id), _soundtracks(c))


def genre_dashboard(spark: SparkSession, root: str, genre: str | int = genres.DEFAULT_GENRE_NAME) -> DataFrame:
    """``section, position, field, number, text`` of one genre, given by name (as
    ``genre_lookup`` finds it) or by id; no rows for an unknown one."""
    c = _cat(spark, root)
    if isinstance(genre, str):
        found = genres.genre_lookup(c.genres, genre).first()
        genre = found["genre_id"] if found else None
    if genre is None:
        return spark.createDataFrame([], "section string, position int, field string, number double, text string")
    return dashboard.genre_dashboard(c.movies, c.genres, _soundtracks(c), genre).drop("genre_id")


def soundtrack_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the next version of the soundtracks table ``out`` (by default a new one under
    the checkpoint folder) and return it; ``read_published(spark, out)`` sees it from then on."""
    target = out or f"{new_run_dir(spark, 'soundtrack_clean')}/soundtracks"
    return write_version(soundtracks.soundtrack_clean(_cat(spark, root).albums), target)


def titles_by_date(spark: SparkSession, root: str, start_date: str = ingest.DEFAULT_START,
                   end_date: str = ingest.DEFAULT_END) -> DataFrame:
    """Validates both bounds before anything is read."""
    ingest.validate_range(start_date, end_date)
    return ingest.titles_by_date(_cat(spark, root).movies, start_date, end_date)


def album_ids(spark: SparkSession, root: str) -> DataFrame:
    return ingest.album_ids(_cat(spark, root).album_hits)


def count_album_ids(spark: SparkSession, root: str) -> DataFrame:
    return ingest.count_album_ids(_cat(spark, root).album_hits)


def album_popularity_changes(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return ingest.album_popularity_changes(c.albums, c.album_responses)


def album_enrichment(spark: SparkSession, root: str, start: int | None = None,
                     stop: int | None = None) -> DataFrame:
    c = _cat(spark, root)
    return ingest.enrichment_records(c.album_hits, c.album_responses, start, stop)


def upsert_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the upserted albums snapshot and, beside it, the audit of what the upsert
    inserts, changes or keeps; return the audit."""
    c = _cat(spark, root)
    target = out or new_run_dir(spark, "upsert_changes")
    records = ingest.enrichment_records(c.album_hits, c.album_responses).checkpoint(eager=True)
    write_table(ingest.upsert_albums(c.albums, records), f"{target}/albums")
    return _write_and_read(ingest.upsert_changes(c.albums, records), f"{target}/upsert_changes")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    return write_new_table(df, path)


def validate_search_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantine (``query, reason``) and the valid answers, unchanged, to
    ``out``; return the quarantine."""
    target = out or new_run_dir(spark, "validate_search_responses")
    answers = _cat(spark, root).search_responses
    write_table(quality.passing(answers, quality.search_response_rules()), f"{target}/valid")
    return _write_and_read(quality.validate_search_responses(answers), f"{target}/quarantine")


def validate_album_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantine (``id, reason``) and the valid details, unchanged, to
    ``out``; return the quarantine."""
    target = out or new_run_dir(spark, "validate_album_responses")
    details = _cat(spark, root).album_responses
    write_table(quality.passing(details, quality.album_response_rules()), f"{target}/valid")
    return _write_and_read(quality.validate_album_responses(details), f"{target}/quarantine")


def movie_input_quality(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantine (``movie_id, reason``) to ``out`` and return it; the
    catalogue itself is only read."""
    c = _cat(spark, root)
    target = out or new_run_dir(spark, "movie_input_quality")
    return _write_and_read(quality.movie_input_quality(c.movies, c.genres), f"{target}/quarantine")


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return quality.search_outcomes(_cat(spark, root).search_responses)


def album_track_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.album_track_count_mismatch(_cat(spark, root).albums)


def albums_multi_title(spark: SparkSession, root: str) -> DataFrame:
    return hits.albums_multi_title(_cat(spark, root).album_hits)


def hit_rerun_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return hits.hit_rerun_duplicates(_cat(spark, root).album_hits)


def hit_title_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return hits.hit_title_mismatch(_cat(spark, root).album_hits)


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return hits.batch_summary(_cat(spark, root).album_hits)


def approx_albums_per_batch(spark: SparkSession, root: str) -> DataFrame:
    return hits.approx_albums_per_batch(_cat(spark, root).album_hits)


def search_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return hits.search_coverage_by_year(c.movies, c.album_hits)


def movie_soundtrack_matches(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.movie_soundtrack_matches(c.movies, _soundtracks(c))


def soundtrack_movie_choice(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return coverage.soundtrack_movie_choice(c.movies, c.albums)


def movie_soundtrack_status(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return coverage.movie_soundtrack_status(c.movies, c.search_responses, c.album_hits, c.album_responses, c.albums)


def orphan_soundtracks(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.orphan_soundtracks(c.movies, _soundtracks(c))


def unmatched_movies(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.unmatched_movies(c.movies, c.genres, _soundtracks(c))


def titles_multi_album(spark: SparkSession, root: str) -> DataFrame:
    return matching.titles_multi_album(_soundtracks(_cat(spark, root)))


def title_case_variants(spark: SparkSession, root: str) -> DataFrame:
    return matching.title_case_variants(_cat(spark, root).movies)


def top_soundtracks(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.top_soundtracks(c.movies, c.genres, _soundtracks(c))


def genre_top_albums(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.genre_top_albums(c.movies, c.genres, _soundtracks(c))


def yearly_soundtrack_trends(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.yearly_soundtrack_trends(c.movies, _soundtracks(c))


def pair_rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.pair_rating_correlation(c.movies, c.genres, _soundtracks(c))


def composer_profiles(spark: SparkSession, root: str) -> DataFrame:
    return matching.composer_profiles(_soundtracks(_cat(spark, root)))


def approx_top_composers(spark: SparkSession, root: str) -> DataFrame:
    return matching.approx_top_composers(_soundtracks(_cat(spark, root)))


def approx_distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.approx_distinct_titles(c.movies, c.genres)


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.approx_rating_quantiles(c.movies, c.genres)


def ingest_rejects(spark: SparkSession, root: str, start_date: str = ingest.DEFAULT_START,
                   end_date: str = ingest.DEFAULT_END, start: int | None = None,
                   stop: int | None = None) -> DataFrame:
    """Write the rejects of both ingest steps as a table and return it: titles whose search
    failed or never landed, and albums of the stored hits without details."""
    c = _cat(spark, root)
    titles = ingest.titles_by_date(c.movies, start_date, end_date)
    rejects = ingest.ingest_rejects(titles, c.search_responses, c.album_hits, c.album_responses, start, stop)
    return _write_and_read(rejects, f"{new_run_dir(spark, 'ingest_rejects')}/rejects")


def search_hits_ingest(spark: SparkSession, root: str, start_date: str = ingest.DEFAULT_START,
                       end_date: str = ingest.DEFAULT_END, batch_id: int | None = None,
                       run_time: _dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Append one search batch to the hits and return all hits, stored and new.

    ``out`` names the hit table that the batch joins: ``root``'s own one, whose readers
    then see the new hits too, or another that holds only new batches (by default a new
    one). Stored rows are never rewritten. The batch id is the next free one unless given;
    a restart with the same id finds the batch published and adds nothing. Searches that
    failed or never landed become a batch of the table ``ingest_rejects`` beside the hits."""
    ingest.validate_range(start_date, end_date)
    c = _cat(spark, root)
    target = out or f"{new_run_dir(spark, 'search_hits_ingest')}/album_hits"
    if batch_id is None:
        stored = int(ingest.next_batch_id(c.album_hits).first()["batch_id"])
        batch_id = max(stored, max(published(spark, target, "batch"), default=-1) + 1)
    when = run_time or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    titles = ingest.titles_by_date(c.movies, start_date, end_date)
    append_batch(ingest.search_hits(titles, c.search_responses, batch_id, when), target, batch_id)
    beside = target.rstrip("/").rpartition("/")[0]
    append_batch(ingest.search_rejects(titles, c.search_responses), f"{beside}/ingest_rejects", batch_id)
    if target.rstrip("/") == table_path(root, "album_hits"):
        return _cat(spark, root).album_hits
    return c.album_hits.unionByName(read_published(spark, target, ALBUM_HITS))


def album_enrichment_upsert(spark: SparkSession, root: str, start: int | None = None,
                            stop: int | None = None, out: str | None = None) -> DataFrame:
    """Upsert the enrichment records into a new albums snapshot and return it."""
    c = _cat(spark, root)
    records = ingest.enrichment_records(c.album_hits, c.album_responses, start, stop)
    target = out or f"{new_run_dir(spark, 'album_enrichment_upsert')}/albums"
    write_table(ingest.upsert_albums(c.albums, records), target)
    return spark.read.schema(ALBUMS).parquet(target)


def soundtrack_refresh(spark: SparkSession, root: str, start_date: str = ingest.DEFAULT_START,
                       end_date: str = ingest.DEFAULT_END, batch_id: int | None = None,
                       run_folder: str | None = None, publish: bool = False) -> DataFrame:
    """Run or resume the whole refresh; returns the genre report over the new albums.

    ``publish`` makes its hits, albums and soundtracks the current tables under ``root``,
    so that the next refresh builds on them."""
    return refresh.soundtrack_refresh(spark, _cat(spark, root), start_date, end_date, batch_id, run_folder,
                                      publish=publish)


def ingest_backfill(spark: SparkSession, root: str, first_month: str = backfill.FIRST_MONTH,
                    last_month: str = backfill.LAST_MONTH, batch_id: int | None = None,
                    run_folder: str | None = None, publish: bool = False) -> DataFrame:
    """Search, enrich and clean month by month; returns one summary row for each month.

    The new hits, albums and soundtracks are current tables under ``root`` with ``publish``,
    or else under ``<run_folder>/tables``, which any job takes as its root."""
    return backfill.ingest_backfill(spark, _cat(spark, root), first_month, last_month, batch_id, run_folder, publish)


def stream_search_hits(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return streaming.search_hits(spark, root, folder or new_run_dir(spark, "stream_search_hits"))


def stream_hit_dedup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return streaming.hit_dedup(spark, root, folder or new_run_dir(spark, "stream_hit_dedup"))


def stream_hourly_hits(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return streaming.hourly_hits(spark, root, folder or new_run_dir(spark, "stream_hourly_hits"))


def stream_search_errors(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return streaming.search_errors(spark, root, folder or new_run_dir(spark, "stream_search_errors"))


def stream_soundtrack_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return streaming.soundtrack_refresh(spark, root, folder or new_run_dir(spark, "stream_soundtrack_refresh"))


def artist_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.artist_collaboration_components(_cat(spark, root).albums)


def title_album_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graphs.title_album_clusters(_cat(spark, root).album_hits)


def composer_rank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.composer_rank(_cat(spark, root).albums)


def soundtrack_popularity_model(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return models.soundtrack_popularity_model(c.movies, c.genres, _soundtracks(c))


def genre_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return models.genre_profile_clusters(c.movies, c.genres, _soundtracks(c))


def album_type_mix(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.album_type_mix(c.movies, c.genres, c.albums)


def label_share_by_genre(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.label_share_by_genre(c.movies, c.genres, c.albums)


def soundtrack_release_lag(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return matching.soundtrack_release_lag(c.movies, c.genres, c.albums)
