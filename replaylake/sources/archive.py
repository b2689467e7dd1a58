"""Raw archive with one complete, unmodified document per match, and a quarantine table for invalid fetches."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators.documents import is_valid_payload
from replaylake.operators.ranking import first_per_group
from replaylake.schemas import MATCH_DOCUMENTS_SCHEMA
from replaylake.sources.keyed_table import KeyedTable


class DocumentArchive:
    """Stores documents in a table keyed by match ID, since one file per match would create millions of small files.

    Both tables have Bloom filters on the match ID, so inserts only read row groups that may contain the incoming keys.
    """

    def __init__(self, spark: SparkSession, lake_dir: str):
        make_table = partial(
            KeyedTable, spark, schema=MATCH_DOCUMENTS_SCHEMA, bloom_filter=True
        )
        self.documents = make_table(f"{lake_dir}/raw/documents", key=["match_id"])
        self.quarantine = make_table(
            f"{lake_dir}/quarantine/fetches", key=["match_id", "fetch_id"]
        )

    def screen(self, fetches: DataFrame) -> DataFrame:
        """Quarantine fetches whose payload is not a complete JSON object and return the valid ones.

        Valid fetches are selected by anti-joining against the quarantine table, so each payload is parsed only once.
        """
        invalid_fetches = self.quarantine.missing(fetches).filter(~is_valid_payload())
        self.quarantine.append(
            first_per_group(invalid_fetches, ["fetch_id"], "match_id")
        )
        return self.quarantine.missing(fetches)

    def add(self, valid_fetches: DataFrame) -> None:
        """Insert the earliest fetch of each match not yet archived. Existing documents are left unchanged."""
        self.documents.append(
            _deduplicate_by_match(
                self.documents.missing(valid_fetches), F.asc("fetch_id")
            )
        )

    def refresh(self, valid_fetches: DataFrame) -> None:
        """Upsert the latest fetch of each match, unless the same or a newer fetch is already archived."""
        existing = self.documents.around(valid_fetches).select(
            "match_id", F.col("fetch_id").alias("held_fetch_id")
        )
        updates = valid_fetches.join(existing, "match_id", "left").filter(
            F.col("held_fetch_id").isNull()
            | (F.col("fetch_id") > F.col("held_fetch_id"))
        )
        self.documents.replace(
            _deduplicate_by_match(updates, F.desc("fetch_id")), keys=updates
        )


def _deduplicate_by_match(fetches: DataFrame, order_by: Column) -> DataFrame:
    return first_per_group(fetches, ["match_id"], order_by)
