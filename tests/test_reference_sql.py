"""Each job against its DuckDB reference SQL over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from soundreel import jobs
from soundreel.plans import  genres, soundtracks


# Jobs that keep one row per album id, where the odd tables repeat album ids.
KEYED_BY_ALBUM = {"stream_soundtrack_refresh"}


def test_stream_refresh_keeps_one_row_per_repeated_album(spark, odd_dir, duck_odd):
    rows = jobs.stream_soundtrack_refresh(spark, odd_dir).collect()
    ids = [r["album_id"] for r in rows]
    assert len(ids) == len(set(ids))
    clean = {tuple(r) for r in duck_odd.execute(soundtracks.SOUNDTRACK_CLEAN_SQL).fetchall()}
    assert set(ids) == {r[0] for r in clean}
    assert all(tuple(r) in clean for r in rows)
