"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from soundreel.functions.dates import (
    is_valid_iso_date,
    release_year,
    require_iso_date,
    strict_date,
)
from soundreel.functions.nested import (
    artist_list,
    artist_names_json,
    artist_string,
    listed_tracks,
    normalized,
    total_duration,
    url_of,
    with_default,
)
from soundreel.functions.numeric import coerce_numeric, fixed_text, round_or_zero
from soundreel.functions.text import SEARCH_SUFFIX, blank, credit_pieces, search_query, title_key

__all__ = [
    "SEARCH_SUFFIX",
    "artist_list",
    "artist_names_json",
    "artist_string",
    "blank",
    "coerce_numeric",
    "credit_pieces",
    "fixed_text",
    "is_valid_iso_date",
    "listed_tracks",
    "normalized",
    "release_year",
    "require_iso_date",
    "round_or_zero",
    "search_query",
    "strict_date",
    "title_key",
    "total_duration",
    "url_of",
    "with_default",
]
