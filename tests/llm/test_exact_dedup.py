import pytest

from replaylake.llm import jobs, jobs_sql
from replaylake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, run_sql

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def brute_force_dedup(rows: list[tuple], select_keep_id=min) -> list[tuple]:
    results = []
    for doc_id, text, *_ in rows:
        group_ids = [row[0] for row in rows if (row[1] or "") == (text or "")]
        keep_id = select_keep_id(set(group_ids) - {None}, default=None)
        results.append((doc_id, keep_id, len(group_ids), doc_id == keep_id))
    return results


def test_job_matches_reference_sql(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    assert_rows_equal(
        jobs.exact_duplicate_groups(spark, data_dir),
        run_sql(jobs_sql.EXACT_DUPLICATE_GROUPS, data_dir),
    )


@pytest.mark.parametrize("fan_in, largest", [(2, False), (3, True)])
def test_multi_level_merge_handles_hot_key_and_edge_cases(spark, fan_in, largest):
    rows = [
        (i - 50, "hot" if i % 3 == 0 else f"text {i % 140}") for i in range(300)
    ] + edge_case_documents()
    result_df = find_exact_duplicates(
        documents(spark, rows, 7),
        fan_in=fan_in,
        entries_per_holder=10,
        keep_largest_id=largest,
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        brute_force_dedup(rows, max if largest else min),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(i, f"text {i % 20}") for i in range(50)]
    result_df = find_exact_duplicates(
        documents(spark, rows), digest=lambda text: bytes([len(text)])
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), brute_force_dedup(rows))


def test_ignores_ascii_case_only_and_keeps_one_row_per_group(spark):
    rows = [
        (1, "Abc"),
        (2, "aBC"),
        (2, "aBC"),
        (2, "ABC"),
        (3, "É"),
        (4, "é"),
        (5, "abc "),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df, **jobs.EXACT_COPY_RULE)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df.select("doc_id"), [(2,), (3,), (4,), (5,), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
