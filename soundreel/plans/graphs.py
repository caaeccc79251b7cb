"""Graph views of the stored data: co-credit components and ranks, and clusters of
search terms that reach each other through shared albums.

Both graphs are given by incidences (an album row lists artists; a hit links a term
to an album), and the algorithms run on the incidence edges, so an album listing
many artists or the compilation album returned for a tenth of all searches adds its
incidence rows, never the pairs of its members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundreel.operators import co_membership_pagerank, connected_components

DAMPING = 0.85

# Node ids of a bipartite graph: member nodes sort before group nodes, so a
# component's smallest id is its smallest member whenever it has one.
_MEMBER, _GROUP = "0", "1"


def album_row_key() -> Column:
    """Identity of an albums row: the album id, the crediting title and a hash of the
    whole record, since one album id may be stored more than once."""
    return F.concat_ws("/", F.col("album_info.album_id"), F.col("movie_title"),
                       F.hex(F.xxhash64(F.to_json(F.struct("album_info", "album_details")))))


def album_artist_incidence(albums: DataFrame) -> DataFrame:
    """``album_id, artist``: distinct non-null, non-empty artist entries per albums
    row (``album_id`` holds the row's identity)."""
    return (
        albums.select(album_row_key().alias("album_id"), F.explode("album_info.artists").alias("artist"))
        .filter(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))
        .distinct()
    )


def _bipartite_components(incidence: DataFrame, member: str, group: str) -> DataFrame:
    """``member, label, size``: each member's component over the bipartite graph, the
    component named by its smallest member, ``size`` = members in it."""
    edges = incidence.select(
        F.concat(F.lit(_MEMBER), F.col(member)).alias("src"),
        F.concat(F.lit(_GROUP), F.col(group)).alias("dst"),
    )
    labels = connected_components(edges).filter(F.col("node").startswith(_MEMBER)).select(
        F.expr("substring(node, 2)").alias(member), F.expr("substring(label, 2)").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label")


def artist_collaboration_components(albums: DataFrame) -> DataFrame:
    """``artist, component, component_size``: connected components of co-credit, an
    artist linked to every artist listed on one of its album rows; each component is
    named by its smallest artist (code point order)."""
    comps = _bipartite_components(album_artist_incidence(albums), "artist", "album_id")
    return comps.select("artist", F.col("label").alias("component"),
                        F.col("size").cast("bigint").alias("component_size"))


def title_album_clusters(album_hits: DataFrame) -> DataFrame:
    """``search_term, cluster, cluster_terms, cluster_albums``: components of the graph
    linking each hit's search term to its album; a cluster is named by its smallest
    album id."""
    incidence = album_hits.select("search_term", F.col("raw_data.id").alias("album_id")).distinct()
    # Albums are the members here: they name the clusters.
    comps = _bipartite_components(incidence, "album_id", "search_term")
    terms = incidence.join(comps.select("album_id", "label"), "album_id").select("search_term", "label").distinct()
    # One row for each cluster, so the members of a large cluster are joined only once.
    counts = terms.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_terms")).join(
        comps.groupBy("label").agg(F.max("size").alias("size")), "label")
    return (
        terms.join(counts, "label")
        .select("search_term", F.col("label").alias("cluster"), F.col("cluster_terms").cast("bigint"),
                F.col("size").cast("bigint").alias("cluster_albums"))
    )


def composer_rank(albums: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``artist, rank_value``: PageRank of the co-credit graph, edge weight = album rows
    listing both artists, with teleport and dangling mass spread evenly."""
    inc = album_artist_incidence(albums).select(F.col("album_id").alias("group"), F.col("artist").alias("node"))
    return co_membership_pagerank(inc, damping=damping).select(
        F.col("node").alias("artist"), "rank_value"
    )
