"""The raw document archive. The payloads, the damaged ones included, are made up for the tests."""

import pytest

from replaylake.plans.raw import raw_match_archive, raw_match_refresh
from replaylake.sources.lake import Lake
from replaylake.sources.tables import create_match_ids_df
from tests.compare import assert_rows_equal
from tests.made_up import (
    get_data_file_mtimes,
    make_fetch,
    make_df,
    land,
    corrupt_data_pages,
)

FIRST_PAYLOAD = ' {\r\n  "note": "café \\u00e9",\n\n  "replay_url": null\n}\n'
LATER_PAYLOAD = '{"replay_url": "http://replays.invalid/1"}'
FETCHES = [
    make_fetch(1, 1, '{"cut'),
    make_fetch(2, 1, FIRST_PAYLOAD),
    make_fetch(3, 1, LATER_PAYLOAD),
    make_fetch(4, 1, None),
    make_fetch(5, 2, "{}"),
]


def stored(spark, lake_dir):
    return (
        Lake(spark, lake_dir).archive().documents.read().select("match_id", "payload")
    )


def test_incremental_load_is_idempotent_and_preserves_first_valid_payload(
    spark, tmp_path
):
    lake_dir = f"{tmp_path}/lake"
    raw_match_archive(spark, land(tmp_path, match_documents=FETCHES[:2]), lake_dir)
    raw_match_archive(spark, land(tmp_path, match_documents=FETCHES), lake_dir)
    mtimes = get_data_file_mtimes(lake_dir)
    result_df = raw_match_archive(spark, str(tmp_path), lake_dir)

    assert get_data_file_mtimes(lake_dir) == mtimes
    assert_rows_equal(stored(spark, lake_dir), [(1, FIRST_PAYLOAD), (2, "{}")])
    assert_rows_equal(result_df.drop("payload_sha256"), [(1, 2, 1, 2), (2, 5, 0, 0)])
    quarantine_df = Lake(spark, lake_dir).archive().quarantine.read()
    assert_rows_equal(
        quarantine_df.select("fetch_id", "payload"), [(1, '{"cut'), (4, None)]
    )


def test_late_arriving_older_fetch_does_not_overwrite_refresh(spark, tmp_path):
    lake_dir = f"{tmp_path}/lake"
    result_df = raw_match_refresh(
        spark, land(tmp_path / "all", match_documents=FETCHES), lake_dir
    )
    assert_rows_equal(
        result_df,
        [
            (1, 3, "http://replays.invalid/1", "replaced", True),
            (2, 5, None, "kept", False),
        ],
    )
    mtimes = get_data_file_mtimes(lake_dir)

    raw_match_refresh(
        spark, land(tmp_path / "late", match_documents=FETCHES[:2]), lake_dir
    )
    assert get_data_file_mtimes(lake_dir) == mtimes
    assert_rows_equal(stored(spark, lake_dir), [(1, LATER_PAYLOAD), (2, "{}")])


@pytest.mark.parametrize("new_ids", [[1003], list(range(1003, 1103, 4))])
def test_add_prunes_row_groups_with_bloom_filters(spark, tmp_path, new_ids):
    archive = Lake(spark, tmp_path).archive()

    def add_documents(match_ids, payload: str) -> None:
        archive.add(
            make_df(
                spark,
                "match_documents",
                [make_fetch(match_id, match_id, payload) for match_id in match_ids],
            )
        )

    # Every file spans the same id range, so it can only be pruned by its Bloom filter.
    for remainder in (0, 1):
        add_documents(range(remainder, 4000, 4), FIRST_PAYLOAD)
    for file in get_data_file_mtimes(archive.documents.path):
        corrupt_data_pages(file)
    add_documents(range(2, 4000, 4), FIRST_PAYLOAD)

    add_documents([1002, *new_ids], LATER_PAYLOAD)
    actual_df = archive.documents.lookup(
        create_match_ids_df(spark, [1002, *new_ids])
    ).select("match_id", "payload")
    assert_rows_equal(
        actual_df,
        [(1002, FIRST_PAYLOAD), *[(match_id, LATER_PAYLOAD) for match_id in new_ids]],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        add_documents([1001], LATER_PAYLOAD)
