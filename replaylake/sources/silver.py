"""Read a lake's three Silver tables and publish matches to them."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators.audit import (
    combine_table_totals,
    summarize_match_contents,
    table_totals,
)
from replaylake.schemas import LONG, TABLE_SCHEMAS, record
from replaylake.session import run_concurrently
from replaylake.sources import folders
from replaylake.sources.keyed_table import IDS_PER_BLOCK, KeyedTable
from replaylake.sources.tables import read_silver, read_table, get_table_path
from replaylake.workspace import checkpoint

LEDGER_TABLE = "silver_ledger"
LEDGER = record(
    match_id=LONG,
    match_rows=LONG,
    player_rows=LONG,
    sample_rows=LONG,
    game_end_tick=LONG,
    tower_damage=LONG,
    sample_net_worth=LONG,
)

# Maps each Silver table to its row count column in the ledger.
ROW_COUNTS = {
    "silver_match": "match_rows",
    "player_match": "player_rows",
    "player_timeseries": "sample_rows",
}

# Samples are the bulk of the lake, so their files span fewer ids than those of other tables.
SAMPLE_IDS_PER_FILE = 16_384


class SilverStore:
    """The Silver tables of a lake. They use the input table names, so a lake can be the ``data_dir`` for all analytics.

    Writes are not atomic across tables. A small *ledger* of per-match row counts is written last and records what
    has been ingested, so a match from an interrupted run is reprocessed and status lookups never scan the samples.

    An empty lake is bootstrapped from the tables in ``origin_dir``, which are never modified. The first
    :meth:`publish` copies them in the same write as the new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake_dir: str,
        origin_dir: str | None = None,
        sample_ids_per_file: int = SAMPLE_IDS_PER_FILE,
    ):
        self.spark = spark
        self._origin_dir = origin_dir
        self._first_dir = f"{lake_dir}/_first_tables"
        layouts = {
            "silver_match": {},
            "player_match": {"sort_by": ["player_id"]},
            "player_timeseries": {
                "sort_by": ["player_id", "sample_index"],
                "ids_per_file": sample_ids_per_file,
            },
        }
        self.tables = {
            name: KeyedTable(
                spark,
                get_table_path(lake_dir, name),
                TABLE_SCHEMAS[name],
                ["match_id"],
                **layout,
            )
            for name, layout in layouts.items()
        }
        ledger_dir = get_table_path(lake_dir, LEDGER_TABLE)
        self._ledger = KeyedTable(
            spark, ledger_dir, LEDGER, ["match_id"], ids_per_file=IDS_PER_BLOCK
        )
        self._install_first_tables()

    def read(self, around: DataFrame | None = None) -> list[DataFrame]:
        """Read the match, player and sample tables, optionally pruned to a superset of the matches in ``around``."""
        if self._origin_dir and not self._started():
            return read_silver(self.spark, self._origin_dir)
        return [
            table.read() if around is None else table.around(around)
            for table in self.tables.values()
        ]

    def contents(self, around: DataFrame | None = None) -> DataFrame:
        """Return the ledger's row counts and control totals for all matches, or at least for those in ``around``."""
        if not self._ledger.exists():
            return summarize_match_contents(*self.read(around))
        return self._ledger.read() if around is None else self._ledger.around(around)

    def presence(self, matches: DataFrame) -> DataFrame:
        """Return one row per match id, with a presence flag per table and ``complete`` if it is in all three."""
        counts_df = (
            matches.select("match_id")
            .distinct()
            .join(self.contents(around=matches), "match_id", "left")
        )
        flags = [
            F.expr(f"coalesce({count_col}, 0) > 0 AS {table}")
            for table, count_col in ROW_COUNTS.items()
        ]
        return counts_df.select("match_id", *flags).withColumn(
            "complete", F.least(*self.tables)
        )

    def publish(
        self,
        matches: DataFrame,
        players: DataFrame,
        samples: DataFrame,
        prerequisite: Callable[[], None] = lambda: None,
    ) -> None:
        """Replace all rows of the given matches in the three tables, then record the matches in the ledger.

        ``prerequisite`` runs concurrently with the three writes. No match is marked as ingested until it finishes.
        """
        new_dfs = dict(zip(self.tables, (matches, players, samples)))
        has_ledger = self._ledger.exists()
        staging_dir = f"{self._first_dir}/{uuid.uuid4().hex}"

        def upsert_table(name: str, table: KeyedTable) -> DataFrame:
            table.replace(new_dfs[name], matches)
            return table.around(matches) if has_ledger else table.read()

        def bootstrap_table(name: str, table: KeyedTable) -> DataFrame:
            origin_dir = self._origin_dir
            base_df = (
                read_table(self.spark, origin_dir, name, missing_ok=True)
                if origin_dir
                else table.read()
            )
            return table.write_merged(
                base_df, new_dfs[name], matches, f"{staging_dir}/{name}"
            )

        if not has_ledger:
            # Stage the missing tables first, so that an interrupted run creates either all of them or none.
            totals_df = self._write_tables(
                upsert_table if self._started() else bootstrap_table, prerequisite
            )
            self._ledger.write_merged(
                self._ledger.read(), totals_df, matches, f"{staging_dir}/{LEDGER_TABLE}"
            )
            folders.mark_ready(self.spark, staging_dir)
            self._install_first_tables()
        elif matches.isEmpty():
            prerequisite()
        else:
            totals_df = self._write_tables(upsert_table, prerequisite)
            self._ledger.replace(
                totals_df.join(matches, "match_id", "left_semi"), matches
            )

    def _write_tables(
        self,
        write_table: Callable[[str, KeyedTable], DataFrame],
        prerequisite: Callable[[], None],
    ) -> DataFrame:
        """Write the tables concurrently, computing totals from the rows read back as soon as each write finishes."""

        def write_and_compute_totals(name: str, table: KeyedTable) -> DataFrame:
            return checkpoint(table_totals(name, write_table(name, table)))

        writes = [
            partial(write_and_compute_totals, name, table)
            for name, table in self.tables.items()
        ]
        return combine_table_totals(
            *run_concurrently(self.spark, [prerequisite, *writes])[1:]
        )

    def _started(self) -> bool:
        return any(table.exists() for table in self.tables.values())

    def _install_first_tables(self) -> None:
        for staging_dir in folders.list_matching(self.spark, self._first_dir, "*"):
            if folders.is_ready(self.spark, staging_dir):
                for name, table in {**self.tables, LEDGER_TABLE: self._ledger}.items():
                    if not table.exists():
                        folders.rename(self.spark, f"{staging_dir}/{name}", table.path)
                folders.mark_applied(self.spark, staging_dir)
