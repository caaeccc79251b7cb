"""Declared schemas of every table the jobs read or write.

Reading with a declared schema skips inference, keeps the jobs stable when a file
lacks a column, and lets Parquet prune nested fields that a query never touches.
"""

from __future__ import annotations

ALBUM = (
    "struct<id:string,name:string,release_date:string,total_tracks:int,"
    "external_urls:map<string,string>,artists:array<struct<name:string>>>"
)

TRACKS = "struct<items:array<struct<duration_ms:bigint,track_number:int>>>"

ALBUM_DETAILS = (
    "struct<id:string,name:string,release_date:string,total_tracks:int,type:string,"
    f"uri:string,artists:array<struct<name:string>>,tracks:{TRACKS},popularity:int,"
    "label:string,copyrights:array<map<string,string>>>"
)

ALBUM_INFO = (
    "struct<album_id:string,album_name:string,release_date:string,total_tracks:int,"
    "spotify_url:string,artists:array<string>>"
)

GENRES = "doc_id bigint, genres array<struct<id:int,name:string>>"

MOVIES = (
    "movie_id bigint, title string, original_language string, genre_ids array<int>, "
    "vote_average double, vote_count bigint, popularity double, release_date string, "
    "overview string"
)

SEARCH_RESPONSES = f"query string, error string, albums struct<items:array<{ALBUM}>>"

ALBUM_HITS = (
    "hit_id string, batch_id bigint, hit_seq bigint, inserted_at timestamp, "
    f"search_term string, raw_data {ALBUM}"
)

ALBUM_RESPONSES = (
    "id string, name string, release_date string, total_tracks int, album_type string, "
    f"uri string, artists array<struct<name:string>>, tracks {TRACKS}, popularity int, "
    "label string, copyrights array<map<string,string>>"
)

ALBUMS = f"movie_title string, album_info {ALBUM_INFO}, album_details {ALBUM_DETAILS}"

SOUNDTRACKS = (
    "album_id string, movie_title string, soundtrack_popularity int, total_tracks int, "
    "total_soundtrack_duration_ms bigint, artists string"
)

REJECTS = "stage string, key string, reason string"

TABLE_SCHEMAS: dict[str, str] = {
    "genres": GENRES,
    "movies": MOVIES,
    "search_responses": SEARCH_RESPONSES,
    "album_hits": ALBUM_HITS,
    "album_responses": ALBUM_RESPONSES,
    "albums": ALBUMS,
    "soundtracks": SOUNDTRACKS,
    "rejects": REJECTS,
}
