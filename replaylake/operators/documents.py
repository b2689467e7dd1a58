"""Deduplicate raw match document fetches and extract replay URLs, drafts, objectives and teamfights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.functions.json_text import prevent_inlining, parse_json_strict
from replaylake.operators.ranking import first_per_group
from replaylake.schemas import DOCUMENT_SCHEMA, get_field_types, record

# Team ids used in match documents.
RADIANT, DIRE = 0, 1

# Silver column -> (document field, tolerance allowed when comparing them).
RECONCILED_FIELDS = {
    "league_id": ("leagueid", 0),
    "radiant_score": ("radiant_score", 0),
    "dire_score": ("dire_score", 0),
    "radiant_win": ("radiant_win", 0),
    "duration_seconds": ("duration", 1),
}


def decode_payload(*fields: str) -> Column:
    """Parse the given top-level fields of ``payload``, returning null unless it is a complete JSON object."""
    return parse_json_strict(
        "payload", record(**get_field_types(DOCUMENT_SCHEMA, *fields))
    )


def is_valid_payload() -> Column:
    return decode_payload("replay_url").isNotNull()


def replay_url(document: Column | None = None) -> Column:
    """Return a decoded document's replay URL, or null if it is empty. Decodes ``payload`` by default."""
    document = decode_payload("replay_url") if document is None else document
    return F.nullif(document["replay_url"], F.lit(""))


def get_earliest_fetches(fetches: DataFrame, *fields: str) -> DataFrame:
    """Return each match's earliest valid fetch, decoded as ``document``, which is null if no fetch is valid.

    Payloads are pruned to the requested fields before the shuffle.
    """
    decoded = fetches.select(
        "match_id",
        "fetch_id",
        prevent_inlining(decode_payload(*fields)).alias("document"),
    )
    return first_per_group(
        decoded, ["match_id"], F.col("document").isNull(), "fetch_id"
    )


def get_replay_urls(fetches: DataFrame) -> DataFrame:
    """Return each match's replay URL, or an ``error`` explaining why it is missing."""
    document = F.col("document")
    url = replay_url(document)
    return get_earliest_fetches(fetches, "replay_url").select(
        "match_id",
        F.when(document.isNotNull(), F.col("fetch_id")).alias("fetch_id"),
        url.alias("replay_url"),
        F.when(document.isNull(), "no_document")
        .when(url.isNull(), "no_url")
        .alias("error"),
    )


def _complete_entries(array_name: str) -> Column:
    """Deduplicate one of the document's arrays and drop entries with any null field."""
    fields = DOCUMENT_SCHEMA[array_name].dataType.elementType.names

    def is_complete(entry: Column) -> Column:
        return F.least(*[entry[field].isNotNull() for field in fields])

    return F.array_distinct(F.filter(F.col("document")[array_name], is_complete))


def extract_draft_entries(fetches: DataFrame) -> DataFrame:
    """Return one row per match and distinct pick or ban. ``first_pick`` flags the draft's earliest picks."""
    first_order = F.array_min(
        F.filter("draft", lambda entry: entry["is_pick"])["order"]
    )
    return (
        get_earliest_fetches(fetches, "radiant_win", "picks_bans")
        .select(
            "match_id",
            "document.radiant_win",
            prevent_inlining(_complete_entries("picks_bans")).alias("draft"),
        )
        .withColumn("first_order", first_order)
        .select("match_id", "radiant_win", "first_order", F.inline("draft"))
        .withColumn(
            "first_pick", F.col("is_pick") & (F.col("order") == F.col("first_order"))
        )
        .drop("first_order")
    )


def _winning_team() -> Column:
    return F.when(F.col("radiant_win"), RADIANT).when(~F.col("radiant_win"), DIRE)


def compute_draft_patterns(drafts: DataFrame) -> DataFrame:
    """Aggregate picks, bans, first picks and wins per hero from the output of :func:`extract_draft_entries`."""
    is_pick = F.col("is_pick")
    draft_count = drafts.select(F.count_distinct("match_id")).scalar()
    return (
        drafts.groupBy("hero_id")
        .agg(
            F.count_if(is_pick).alias("picks"),
            F.count_if(~is_pick).alias("bans"),
            F.count_if("first_pick").alias("first_picks"),
            F.count_if(is_pick & (F.col("team") == _winning_team())).alias("wins"),
            F.count_distinct("match_id").alias("contest_rate"),
            F.avg(F.when(is_pick, F.col("order"))).alias("avg_pick_order"),
        )
        .withColumn("contest_rate", F.col("contest_rate") / draft_count)
    )


def extract_objective_entries(fetches: DataFrame) -> DataFrame:
    """Return one row per match and distinct objective taken by Radiant or Dire."""
    return (
        get_earliest_fetches(fetches, "radiant_win", "objectives")
        .select(
            "match_id",
            "document.radiant_win",
            F.inline(_complete_entries("objectives")),
        )
        .filter(F.col("team").isin(RADIANT, DIRE))
        .withColumnRenamed("type", "objective_type")
    )


def compute_objective_control(objectives: DataFrame) -> DataFrame:
    """Compute the win rate of the first team to take each objective type in :func:`extract_objective_entries`."""
    first_second = F.min("time")
    radiant_first = F.min(F.when(F.col("team") == RADIANT, F.col("time"))).eqNullSafe(
        first_second
    )
    games = F.count("*")
    wins = F.count_if(F.col("radiant_first") == F.col("radiant_win"))
    return (
        objectives.filter(F.col("radiant_win").isNotNull())
        .groupBy("match_id", "radiant_win", "objective_type")
        .agg(
            F.count("*").alias("taken"),
            first_second.alias("first"),
            radiant_first.alias("radiant_first"),
        )
        .groupBy("objective_type")
        .agg(
            games.alias("games"),
            F.sum("taken").alias("taken"),
            wins.alias("first_taker_wins"),
            (wins / games).alias("first_taker_win_rate"),
            F.avg("first").alias("avg_first_second"),
        )
    )


def extract_teamfights(fetches: DataFrame) -> DataFrame:
    """Return one row per match and distinct teamfight, with its start and end in game seconds."""
    fights = F.inline(_complete_entries("teamfights")).alias("fight_start", "fight_end")
    return get_earliest_fetches(fetches, "teamfights").select("match_id", fights)


def find_field_mismatches(fetches: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile documents against Silver and return one row per match and mismatched field."""

    def compare_field(field: str, source_field: str, tolerance: int) -> Column:
        document_value = F.col("document")[source_field]
        silver_value = F.col(field)
        differs = (
            F.abs(document_value - silver_value) > tolerance
            if tolerance
            else document_value != silver_value
        )
        finding = F.when(
            document_value.isNull() != silver_value.isNull(), "missing"
        ).when(differs, "different")
        return F.struct(
            F.lit(field).alias("field"),
            finding.alias("finding"),
            document_value.cast("double").alias("document_value"),
            silver_value.cast("double").alias("silver_value"),
        )

    comparisons = [
        compare_field(field, *rule) for field, rule in RECONCILED_FIELDS.items()
    ]
    return (
        get_earliest_fetches(
            fetches, *[source_field for source_field, _ in RECONCILED_FIELDS.values()]
        )
        .filter(F.col("document").isNotNull())
        .join(matches, "match_id")
        .select("match_id", F.inline(F.array(*comparisons)))
        .filter(F.col("finding").isNotNull())
    )
