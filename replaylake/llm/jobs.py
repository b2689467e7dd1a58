"""Jobs that run the corpus operators with production settings over a directory of tables.

The directory holds ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``, each as ``<name>.parquet``.
Jobs that train a model hold out a fixed fold of the ids and flag it, so that the output can be used to evaluate on
unseen documents. Most jobs report checksums instead of large outputs; call the operators directly for the full data.
"""

import hashlib
import os
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.llm import (
    curriculum,
    embedding_dedup,
    exact_dedup,
    language_id,
    language_model,
    lsh_forest,
    main_text,
    packing,
    personal_data,
    prefix_trie,
    repeated_spans,
    spelling,
    toxicity,
)
from replaylake.llm.batches import SLICE_ROWS
from replaylake.llm.rows import in_fold, read_corpus_table

# Source weights at the start, middle and end of training. They average 5, 2 and 1: training starts on a broad mix
# and shifts toward the preferred sources.
SOURCE_SCHEDULES = ((3.0, 5.0, 7.0), (2.0, 2.0, 2.0), (1.5, 1.0, 0.5))

# Ignore ASCII case when comparing texts, and keep the latest duplicate (the largest id).
EXACT_COPY_RULE = {"fold_case": True, "keep_largest_id": True}

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Each pair is (number of folds, held-out fold).
_FLUENCY_FOLD = (7, 2)
_TOXICITY_FOLD = (5, 0)
_LANGUAGE_FOLD = (4, 2)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs at least twice in the corpus, and return each document's remainder.

    The checksum covers the remaining bytes. In ``text``, a partially removed multi-byte character becomes U+FFFD.
    """
    return repeated_spans.remove_repeated_spans(
        read_corpus_table(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(spans) > 0 AS has_repeats",
        "make_valid_utf8(string(kept)) AS text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model of the corpus and under a unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(*_FLUENCY_FOLD)
    model = language_model.train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count, at a Jaccard threshold of 0.8 over five-word shingles."""
    return lsh_forest.find_near_duplicates(read_corpus_table(spark, data_dir)).drop(
        "key"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being labelled toxic and its number of toxic passages."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(*_TOXICITY_FOLD)
    model = toxicity.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def build_checksummed_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Tokenize documents into chunks of at most 4,096 tokens, replacing each chunk's token ids with their CRC-32.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer_path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, carried=carried
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into as few 4,096-token sequences as can be found, and return each chunk's placement."""
    return packing.pack_chunks(
        build_checksummed_chunks(read_corpus_table(spark, data_dir), tokenizer_dir)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on the corpus's own labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(*_LANGUAGE_FOLD)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and link count, at a cosine similarity threshold of 0.95."""
    return embedding_dedup.find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def build_mixing_plan(docs: DataFrame, *, with_documents: bool = True) -> DataFrame:
    """Plan a curriculum with :data:`SOURCE_SCHEDULES` assigned to the sources round-robin."""
    schedules = curriculum.assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    return curriculum.plan_curriculum(docs, schedules, with_documents=with_documents)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its first position in the training order."""
    plan = build_mixing_plan(read_corpus_table(spark, data_dir), with_documents=False)
    training_order = curriculum.build_training_order(plan, with_unused=True)
    return training_order.filter("coalesce(epoch, 0) = 0").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "position AS first_position",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using a model trained on synthetic layouts built from the pages' words."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(
        pages, main_text.train_extractor(main_text.generate_training_pages(pages))
    )
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    groups = exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir), **EXACT_COPY_RULE
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data (PII) spans as ``kind:start:end``, with offsets in code points.

    Email addresses, IP addresses, card numbers and international phone numbers also get counts and a separate
    checksum, since their detection does not depend on context.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS]
    return personal_data.find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") > 0).alias("has_personal_data"),
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word of seven or more letters that occurs at least twice to its canonical spelling."""
    return spelling.group_spelling_variants(
        spelling.extract_words(read_corpus_table(spark, data_dir), spelling.MIN_LETTERS)
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, the number of conversations that share it and the tokens saved."""
    return build_trie_report(
        prefix_trie.build_prefix_trie(
            read_corpus_table(spark, data_dir, "conversations")
        )
    )


def build_trie_report(trie: prefix_trie.PrefixTrie) -> DataFrame:
    """Return each trie node with the SHA-256 of the ascending, comma-joined ids of the conversations that end there.

    Partial checksums cannot be merged, so each node's runs of ids are streamed through the hash in order.
    """
    runs = trie.ends.selectExpr(
        "node", "conv_ids[0] AS first", "binary(array_join(conv_ids, ',')) AS ids"
    )
    sorted_runs = runs.repartition("node").sortWithinPartitions("node", "first")
    checksums = sorted_runs.mapInArrow(_checksum_runs, "node binary, sha256 string")
    return trie.nodes.join(checksums, "node", "left").selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        "coalesce(sha256, sha2('', 256)) AS ends_sha256",
    )


def _checksum_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_checksum(node: bytes, runs: Iterator[tuple[bytes, bytes]]) -> dict:
        digest = hashlib.sha256(next(runs)[1])
        for _, ids in runs:
            digest.update(b"," + ids)
        return {"node": node, "sha256": digest.hexdigest()}

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    checksums = (
        compute_checksum(node, runs) for node, runs in groupby(rows, itemgetter(0))
    )
    while output_rows := list(islice(checksums, SLICE_ROWS)):
        yield pa.RecordBatch.from_pylist(output_rows)
