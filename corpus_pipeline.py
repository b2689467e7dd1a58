"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
return input rows unmodified and preserve every column, regardless of its name. Every stage handles nulls in any
column, texts of any length, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from replaylake.llm import curriculum, exact_dedup, jobs, lsh_forest, packing, toxicity
from replaylake.llm.rows import read_corpus_table, with_scan_order
from replaylake.workspace import Scratch, checkpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop every document it predicts as toxic, labelled or not.

    A score of exactly 0.5 counts as toxic. Null and empty texts are kept. If there are no labels, nothing is dropped.
    """
    model = toxicity.train_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (any one on ties). Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs, **jobs.EXACT_COPY_RULE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (any one on ties).

    The similarity threshold of 0.8 is inclusive. Texts with no words are kept.
    """
    return lsh_forest.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each repeated as often as it is sampled (at most three times).

    Ties in position are broken by document id. Texts with no words are dropped.
    """
    return curriculum.build_training_order(jobs.build_mixing_plan(docs)).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its position in a sequence. Sequence ids follow the write order of ``docs``.

    A document that was sampled twice is packed twice. Null text is treated as an empty document.
    """
    chunks_df = checkpoint(
        jobs.build_checksummed_chunks(with_scan_order(docs), carried=["place"])
    )
    return packing.pack_chunks(chunks_df.orderBy("place", "piece").drop("place"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return checkpoint(docs)
