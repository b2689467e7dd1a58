from collections import Counter

import corpus_pipeline
from replaylake.workspace import Scratch
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, generate_text


def write_input_tables(
    spark, data_dir, rows: list[tuple], toxicity_labels: list[tuple]
) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(toxicity_labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # A nonsense phrase stands in for toxic content.
    rows = [
        (
            i,
            f"{generate_text(i, 90)} {'grumph snarf' * (i % 5 == 0)}",
            "en",
            "abc"[i % 3],
        )
        for i in range(150)
    ]
    duplicates = [
        (200, rows[1][1].upper(), "en", "a"),
        (201, f"{rows[2][1]} more", "en", "a"),
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        rows + duplicates + edge_case_documents(),
        [(i, int(i % 5 == 0)) for i in range(100)],
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    with Scratch(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(scratch.keep(stage(spark, stage_dfs[-1], data_dir)))
        assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
        stage_dfs[-1] = stage_dfs[-1].filter("piece = 0")
        raw, non_toxic, exact_deduped, near_deduped, mixed, packed = (
            Counter(row.doc_id for row in df.select("doc_id").collect())
            for df in stage_dfs
        )
    assert raw - non_toxic == Counter(range(0, 150, 5))
    assert non_toxic - exact_deduped == Counter([1, 901, None, 905])
    assert exact_deduped - near_deduped == Counter([201])
    assert set(mixed) <= set(near_deduped) and mixed[3] == 3
    assert packed == mixed


def test_packing_preserves_write_order_regardless_of_file_size(spark, tmp_path):
    docs_df = spark.range(0, 16_000, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('a ', id DIV 400) AS text"
    )
    docs_df.write.parquet(f"{tmp_path}/mixed")
    packed_rows = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(f"{tmp_path}/mixed"), str(tmp_path)
    ).collect()
    first_half, second_half = (
        [row.sequence_id for row in packed_rows if row.doc_id // 8000 == half]
        for half in (0, 1)
    )
    assert max(first_half) < min(second_half)


def test_packs_documents_from_joined_tables(spark, tmp_path):
    data_dir = write_input_tables(
        spark, tmp_path, [(1, "a b"), (2, None)], [(1, 0), (2, 0)]
    )
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, docs_df.join(labels_df, "doc_id", "left_semi"), data_dir
    )
    assert_rows_equal(
        packed_df.select("doc_id", "length", "offset"), [(1, 3, 0), (2, 1, 3)]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    packed_df = corpus_pipeline.run_pipeline(
        spark, write_input_tables(spark, tmp_path, [], [])
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
