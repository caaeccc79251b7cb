"""Everything the dashboard shows for one genre, as one long table.

The sections have rows of different shapes. Each becomes a list in one nested row for the
genre, so that no figure is worked out twice, and the row is then unrolled to one line for
each field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from soundreel.plans import analytics as a
from soundreel.plans import sqlparts as q
from soundreel.plans.genres import GENRE_LOOKUP_SQL
from soundreel.plans.relations import all_genres, of_genre
from soundreel.plans.report import genre_figures

STATS = ["movie_avg_rating", "movie_avg_votecount", "movie_avg_popularity", "total_movie_counts", "avg_tracks", "r",
         "slope", "intercept"]
TIMELINE = ["release_year", "movie_avg_rating", "movie_avg_popularity", "total_movie_counts"]
TOP_MOVIES = [c for c in a.TOP_MOVIE_COLUMNS if c not in ("genre_id", "rank", "movie_id", "album_id")]
TOP_COMPOSERS = ["composer", "credit_count"]


def _fields(df: DataFrame, columns: Sequence[str]) -> Column:
    """The ``field, number, text`` entries of a row: text for text columns, else a double."""
    entries = []
    for name in columns:
        number = isinstance(df.schema[name].dataType, NumericType)
        entries.append(F.struct(F.lit(name).alias("field"),
                                (F.col(name) if number else F.lit(None)).cast("double").alias("number"),
                                (F.lit(None) if number else F.col(name)).cast("string").alias("text")))
    return F.array(*entries)


def _section(df: DataFrame, name: str, position: str, columns: Sequence[str]) -> DataFrame:
    """``genre_id`` and a list, in order of ``position``, of each row's entries."""
    rows = df.groupBy("genre_id").agg(F.array_sort(F.collect_list(F.struct(position, _fields(df, columns).alias("fields")))).alias("_rows"))
    return rows.select("genre_id", F.transform("_rows", lambda r: r["fields"]).alias(name))


def genre_dashboard(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame, genre_id: int | None = None) -> DataFrame:
    """``genre_id, section, position, field, number, text`` for one listed genre, or all.

    Section 'stats' always has its row of figures, null ones included; 'timeline' (complete
    years, ascending), 'top_movies' and 'top_composers' have one position for each row.
    """
    movies, genres = of_genre(movies, genres, genre_id)
    # Ten rows a genre at most: the list and the fit are taken from the same ones.
    top = a.top_movies(movies, genres, soundtracks).checkpoint(eager=True)
    figures = all_genres(genres).join(genre_figures(movies, genres, soundtracks), "genre_id", "left").join(
        a.top_movie_fit(top, genres), "genre_id", "left").withColumns({
            "total_movie_counts": F.coalesce("total_movie_counts", F.lit(0)), "avg_tracks": F.coalesce("avg_tracks", F.lit(0.0))})
    sections = {
        "timeline": _section(a.genre_timeline(movies, genres).dropna(), "timeline", "release_year", TIMELINE),
        "top_movies": _section(top, "top_movies", "rank", TOP_MOVIES),
        "top_composers": _section(a.top_composers(movies, genres, soundtracks), "top_composers", "rank", TOP_COMPOSERS),
    }
    whole = figures.select("genre_id", F.array(_fields(figures, STATS)).alias("stats"))
    for section in sections.values():
        whole = whole.join(section, "genre_id", "left")
    lists = F.array(*[F.struct(F.lit(name).alias("section"), F.col(name).alias("rows")) for name in ("stats", *sections)])
    return (
        whole.select("genre_id", F.inline(lists))
        .select("genre_id", "section", F.posexplode("rows").alias("at", "fields"))
        .select("genre_id", "section", (F.col("at") + 1).alias("position"), F.inline("fields"))
    )


def _long(section: str, table: str, position: str, columns: dict[str, bool]) -> str:
    """SQL for the fields of one section; ``columns`` says whether each is text."""
    return " UNION ALL ".join(
        f"SELECT '{section}' AS section, {position}::INT AS position, '{name}' AS field, "
        + (f"NULL::DOUBLE AS number, {name}::VARCHAR AS text" if text else f"{name}::DOUBLE AS number, NULL::VARCHAR AS text")
        + f" FROM {table} WHERE genre_id = (SELECT genre_id FROM g_)"
        for name, text in columns.items())


GENRE_DASHBOARD_SQL = q.with_ctes(
    f"g_ AS ({GENRE_LOOKUP_SQL})", f"s_ AS ({a.GENRE_STATS_SQL})", f"n_ AS ({a.AVG_TRACK_COUNT_SQL})",
    f"r_ AS ({a.RATING_CORRELATION_SQL})", f"l_ AS ({a.RATING_REGRESSION_SQL})",
    "f_ AS (SELECT s_.*, avg_tracks, r, slope, intercept FROM s_ JOIN n_ USING (genre_id) JOIN r_ USING (genre_id) JOIN l_ USING (genre_id))",
    f"t_ AS (SELECT *, row_number() OVER (PARTITION BY genre_id ORDER BY release_year) AS position FROM ({a.GENRE_TIMELINE_SQL}) "
    "WHERE release_year IS NOT NULL AND movie_avg_rating IS NOT NULL AND movie_avg_popularity IS NOT NULL)",
    f"m_ AS ({a.TOP_MOVIES_SQL})", f"c_ AS ({a.TOP_COMPOSERS_SQL})",
) + " UNION ALL ".join([
    _long("stats", "f_", "1", dict.fromkeys(STATS, False)), _long("timeline", "t_", "position", dict.fromkeys(TIMELINE, False)),
    _long("top_movies", "m_", "rank", {c: c in ("movie_title", "artists") for c in TOP_MOVIES}),
    _long("top_composers", "c_", "rank", {"composer": True, "credit_count": False}),
])
