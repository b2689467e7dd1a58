"""Structured Streaming jobs that incrementally update output tables as input files arrive."""

from replaylake.streaming.discovery import stream_match_discovery
from replaylake.streaming.publishing import stream_silver_ingest
from replaylake.streaming.runner import Pace
from replaylake.streaming.samples import stream_minute_snapshots, stream_spatial_growth
from replaylake.streaming.totals import stream_player_totals

__all__ = [
    "Pace",
    "stream_match_discovery",
    "stream_minute_snapshots",
    "stream_player_totals",
    "stream_silver_ingest",
    "stream_spatial_growth",
]
