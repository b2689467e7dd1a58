from collections import Counter, defaultdict

import numpy as np
import pytest

from replaylake.llm import jobs
from replaylake.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    build_training_order,
)
from replaylake.llm.rows import read_corpus_table
from replaylake.operators import lookup
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, generate_text


def make_schedules_df(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<int>"
    )


def make_source_documents_df(spark, **documents_per_source):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return documents(
        spark,
        [(i, generate_text(i, 10), None, source) for i, source in enumerate(sources)],
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark,
        [(1, "", None, source) for source in ("a", None, "￿", "Z", "🙂", "a", "")],
    )
    assigned_df = assign_schedules_round_robin(
        docs_df, [(5, 5), (2, 2), (1, 1)]
    ).selectExpr("source", "weights[0]")
    assert_rows_equal(
        assigned_df,
        [("", 5.0), ("Z", 2.0), ("a", 1.0), ("￿", 5.0), ("🙂", 2.0), (None, 1.0)],
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    docs_df = make_source_documents_df(spark, tiny=2, small=19, large=78, unlisted=1)
    plan_df = plan_curriculum(
        docs_df, make_schedules_df(spark, tiny=[5, 5], small=[0, 4], large=[1, 1])
    )
    totals_df = plan_df.selectExpr(
        "document.source", "target", "size * size(positions) AS taken"
    )
    expected = [
        ("tiny", 60.0, 60),
        ("small", 570.0, 570),
        ("large", 370.0, 370),
        ("unlisted", 0.0, 0),
    ]
    assert_rows_equal(totals_df.groupBy("source", "target").sum("taken"), expected)


def test_source_mix_follows_schedules_throughout_training(spark):
    schedules_df = make_schedules_df(spark, early=[2, 0], late=[0, 0, 4])
    ordered_rows = build_training_order(
        plan_curriculum(
            make_source_documents_df(spark, early=600, late=200), schedules_df
        )
    ).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    quarter_counts = Counter(
        (row.document.source, int(4 * row.position)) for row in ordered_rows
    )
    assert [quarter_counts["early", quarter] for quarter in range(4)] == [
        175,
        125,
        75,
        25,
    ]
    assert [quarter_counts["late", quarter] for quarter in range(4)] == [0, 0, 100, 300]
    assert [row.epoch for row in ordered_rows if row.document.source == "late"] == [
        0
    ] * 200 + [1] * 200


def test_positions_match_numerical_integration_of_schedule(spark):
    weights = {"rising": [1, 4, 9], "dipping": [3, 1, 2, 2]}
    rows = [
        (i, generate_text(i, 1 + i % 13), None, "rising" if i < 30 else "dipping")
        for i in range(120)
    ]
    plan_rows = plan_curriculum(
        documents(spark, rows), make_schedules_df(spark, **weights)
    ).collect()
    time_grid = np.linspace(0, 1, 60_001)
    for source, schedule in weights.items():
        source_rows = [row for row in plan_rows if row.document.source == source]
        cumulative_weight = np.cumsum(
            np.interp(time_grid, np.linspace(0, 1, len(schedule)), schedule)
        )
        positions, sizes = np.array(
            sorted(
                (position, row.size)
                for row in source_rows
                for position in row.positions
            )
        ).T
        midpoints = (np.cumsum(sizes) - sizes / 2) / source_rows[0].target
        assert positions == pytest.approx(
            np.interp(midpoints, cumulative_weight / cumulative_weight[-1], time_grid),
            abs=1e-4,
        )


def test_edge_case_plan_is_independent_of_partitioning(spark):
    rows = [
        *edge_case_documents(),
        *((i, generate_text(i, 7), None, None) for i in range(40)),
    ]
    baseline, repartitioned = (
        jobs.build_mixing_plan(documents(spark, rows, n)).drop("document").collect()
        for n in (1, 5)
    )
    assert_rows_equal(baseline, repartitioned)
    assert_rows_equal(
        [row[:2] for row in baseline],
        [(row[0], len((row[1] or "").encode().split())) for row in rows],
    )
    assert not any(row.positions for row in baseline if row.size == 0)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_rows_join_back_to_their_documents_despite_duplicates_and_nulls(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        *[(1, "a b", "en", "web")] * 3,
        *[
            (1, "a b", "de", "web"),
            (1, "a b", None, "en"),
            (1, "a b", "en", None),
            (1, "a b c", "en", "web"),
        ],
        *[
            (None, "a b", "en", "web"),
            (None, None, None, None),
            (None, None, None, None),
            (None, "", None, None),
        ],
    ]
    plan_rows = jobs.build_mixing_plan(documents(spark, rows)).collect()
    assert_rows_equal([row.document[:4] for row in plan_rows], rows)
    assert all(
        (row.doc_id, row.size)
        == (row.document.doc_id, len((row.document.text or "").split()))
        for row in plan_rows
    )


def test_training_order_shuffles_only_to_sort_and_does_not_recount_words(
    spark, test_data
):
    ordered_df = build_training_order(
        jobs.build_mixing_plan(read_corpus_table(spark, f"{test_data}/sf0.001"))
    ).select("document.*")
    physical_plan = ordered_df._jdf.queryExecution().executedPlan().toString()
    assert physical_plan.count("Exchange rangepartitioning") == 1
    assert (
        "Exchange hashpartitioning" not in physical_plan
        and "regexp" not in physical_plan
    )


def test_job_meets_every_target_within_half_a_document(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    rows_by_source = defaultdict(list)
    for row in (
        jobs.source_mix(spark, data_dir)
        .join(read_corpus_table(spark, data_dir), "doc_id")
        .collect()
    ):
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
    first_rows = [rows_by_source[source][0] for source in sorted(rows_by_source)]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(row.source_size for row in first_rows)
    )
    uncapped_ratios = [
        row.target / (5, 2, 1)[i % 3]
        for i, row in enumerate(first_rows)
        if row.target < 3 * row.source_size
    ]
    assert max(uncapped_ratios) == pytest.approx(min(uncapped_ratios))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert_rows_equal(
        jobs.build_mixing_plan(documents(spark, rows)).drop("document"),
        [(1, 0, 0, 0.0, [])][: len(rows)],
    )
