"""Learned views: a soundtrack-popularity model and clusters of genre profiles.

Both use Spark MLlib, whose estimators train with distributed aggregations.

The popularity model is trained on title-matched (movie, soundtrack) pairs. For
squared loss, the pairs of one movie with the n soundtrack rows of its title weigh
exactly like one row labelled with their mean popularity and weighted n, so the
model trains on one weighted row per movie and the pairs are never listed. Rows are
split into training and held-out sets by a hash of the title: deterministic, and all
movies of a title, which share a label, fall on the same side.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundreel.functions import release_year, title_key
from soundreel.plans import analytics
from soundreel.plans.relations import all_genres, genre_ids, keyed_soundtracks

HOLDOUT_BUCKETS = 5        # one bucket in five is held out
CLUSTERS = 4
SEED = 42


def popularity_training_rows(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per matched movie: features, ``label`` = mean soundtrack popularity of
    its title's rows (known values), ``weight`` = their number, and ``holdout``."""
    per_title = (
        keyed_soundtracks(soundtracks)
        .filter(F.col("soundtrack_popularity").isNotNull())
        .groupBy("title_key")
        .agg(F.avg("soundtrack_popularity").alias("label"), F.count(F.lit(1)).alias("weight"))
    )
    year = release_year("release_date")
    base = movies.filter(F.col("title").isNotNull()).select(
        "movie_id", title_key("title").alias("title_key"), "genre_ids",
        F.coalesce("vote_average", F.lit(0.0)).alias("rating"),
        F.log1p(F.coalesce("vote_count", F.lit(0)).cast("double")).alias("log_votes"),
        F.log1p(F.greatest(F.coalesce("popularity", F.lit(0.0)), F.lit(0.0))).alias("log_popularity"),
        F.coalesce(year, F.lit(0)).cast("double").alias("year"),
        year.isNull().cast("double").alias("no_year"),
    )
    features = ["rating", "log_votes", "log_popularity", "year", "no_year"]
    # The genre documents' ids, one entry of a sparse vector each.
    ids = [str(row["genre_id"]) for row in genre_ids(genres).orderBy("genre_id").collect()]
    if ids:
        base = base.withColumn("genre_words", F.coalesce(F.col("genre_ids").cast("array<string>"), F.array().cast("array<string>")))
        flags = CountVectorizerModel.from_vocabulary(ids, inputCol="genre_words", outputCol="genre_flags")
        base = flags.setBinary(True).transform(base.withColumn("genre_words", F.filter("genre_words", lambda g: g.isNotNull())))
        features.append("genre_flags")
    rows = base.join(per_title, "title_key").withColumn(
        "holdout", (F.abs(F.xxhash64("title_key")) % HOLDOUT_BUCKETS) == 0
    )
    return rows, features


def _metrics(scored: DataFrame, split: str, baseline: float) -> DataFrame:
    err = F.col("prediction") - F.col("label")
    w = F.col("weight").cast("double")
    return scored.agg(
        F.lit(split).alias("split"),
        F.count(F.lit(1)).alias("movies"),
        F.sum("weight").alias("pairs"),
        F.sqrt(F.sum(w * err * err) / F.sum(w)).alias("rmse"),
        (F.sum(w * F.abs(err)) / F.sum(w)).alias("mae"),
        F.sqrt(F.sum(w * (F.col("label") - F.lit(baseline)) ** 2) / F.sum(w)).alias("baseline_rmse"),
    )


def soundtrack_popularity_model(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame,
                                reg_param: float = 0.01) -> DataFrame:
    """Train a weighted least-squares model of soundtrack popularity and report
    ``split, movies, pairs, rmse, mae, baseline_rmse, r2`` on the training and held-out
    movies; the baseline predicts the training mean."""
    rows, features = popularity_training_rows(movies, genres, soundtracks)
    assembled = VectorAssembler(inputCols=features, outputCol="raw").transform(rows)
    train = assembled.filter(~F.col("holdout")).checkpoint(eager=True)
    test = assembled.filter(F.col("holdout"))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(train)
    model = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight",
                             regParam=reg_param, elasticNetParam=0.0, standardization=False).fit(
        scaler.transform(train))
    mean = train.agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("m")).first()["m"]
    out = None
    for split, part in (("train", train), ("holdout", test)):
        scored = model.transform(scaler.transform(part))
        m = _metrics(scored, split, mean)
        out = m if out is None else out.unionByName(m)
    return out.withColumn("r2", 1 - (F.col("rmse") / F.col("baseline_rmse")) ** 2)


PROFILE_FEATURES = ["movie_avg_rating", "movie_avg_votecount", "movie_avg_popularity", "log_movies",
                    "avg_tracks", "mean_duration_ms"]


def genre_profiles(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Per genre with movies: its rating, vote, popularity, size and soundtrack figures."""
    stats = analytics.genre_stats(movies, genres)
    tracks = analytics.avg_track_count(movies, genres, soundtracks)
    duration = analytics.soundtrack_duration_by_genre(movies, genres, soundtracks)
    return (
        stats.filter(F.col("total_movie_counts") > 0)
        .join(tracks, "genre_id", "left").join(duration, "genre_id", "left")
        .select(
            "genre_id",
            F.coalesce("movie_avg_rating", F.lit(0.0)).alias("movie_avg_rating"),
            F.coalesce("movie_avg_votecount", F.lit(0.0)).alias("movie_avg_votecount"),
            F.coalesce("movie_avg_popularity", F.lit(0.0)).alias("movie_avg_popularity"),
            F.log1p(F.col("total_movie_counts").cast("double")).alias("log_movies"),
            F.coalesce("avg_tracks", F.lit(0.0)).alias("avg_tracks"),
            F.coalesce("mean_duration_ms", F.lit(0.0)).alias("mean_duration_ms"),
        )
    )


def genre_profile_clusters(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame,
                           k: int = CLUSTERS) -> DataFrame:
    """``genre_id, cluster, distance`` plus the profile: k-means (seeded) over the
    standardized profiles of the genres that have movies; genres without movies get
    no cluster."""
    profiles = genre_profiles(movies, genres, soundtracks).checkpoint(eager=True)
    n = profiles.count()
    vec = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    clusters = max(1, min(k, n))
    model = KMeans(k=clusters, seed=SEED, featuresCol="features", predictionCol="cluster").fit(scaled)
    centers = model.clusterCenters()
    centers_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    scored = model.transform(scaled).withColumn("f", vector_to_array("features"))
    dist = F.sqrt(F.aggregate(
        F.zip_with("f", F.element_at(centers_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return all_genres(genres).join(
        scored.select("genre_id", F.col("cluster").cast("int"), dist.alias("distance"), *PROFILE_FEATURES),
        "genre_id", "left")
