"""Helpers for building file paths from match ids and extracting match ids from paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match id format in file names: unsigned, no leading zeros, and short enough to fit a 64-bit integer.
ID_PATTERN = "(0|[1-9][0-9]{0,17})"

# Path templates for a match's downloaded replay and its decompressed copy.
REPLAY_PATHS = {"raw": "raw/replays/%d.dem.bz2", "staging": "staging/replays/%d.dem"}

# Directories of the three Silver tables in the layout with one subdirectory per match.
SILVER_FOLDERS = ("match", "player_match", "player_timeseries")


def replay_path(layer: str) -> Column:
    return F.format_string(REPLAY_PATHS[layer], "match_id")


def extract_match_id(pattern: str, group: int = 1) -> Column:
    """Extract the match id from a capture group, or return null if ``path`` does not fully match ``pattern``."""
    return F.regexp_extract("path", rf"\A{pattern}\z", group).try_cast("long")
