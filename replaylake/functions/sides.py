"""Expressions that compare the two sides of a match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from replaylake.schemas import PLAYERS_PER_SIDE


def radiant_lead(metric: str) -> Column:
    """Return Radiant's total minus Dire's, or null if a missing or extra value on either side would distort it."""
    radiant = F.when(F.col("is_radiant"), F.col(metric))
    dire = F.when(~F.col("is_radiant"), F.col(metric))
    has_full_teams = (F.count(radiant) == PLAYERS_PER_SIDE) & (
        F.count(dire) == PLAYERS_PER_SIDE
    )
    return F.when(has_full_teams, F.sum(radiant) - F.sum(dire))


def has_two_teams() -> Column:
    """Check that a match has two distinct, known team ids. An id of 0 means the team is unknown."""
    radiant_id = F.col("radiant_team_id")
    dire_id = F.col("dire_team_id")
    return (radiant_id != dire_id) & (radiant_id != 0) & (dire_id != 0)
