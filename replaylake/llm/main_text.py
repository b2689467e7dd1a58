"""Main text extraction for web pages, using a linear-chain CRF to label each page's sequence of leaf blocks."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.llm.batches import map_slices, make_text_udf
from replaylake.llm.chain_crf import ChainCrf
from replaylake.llm.html_blocks import leaf_blocks
from replaylake.llm.page_features import extract_block_features
from replaylake.llm.page_layouts import generate_page
from replaylake.llm.rows import text_or_empty


def generate_training_pages(pages: DataFrame, *, max_pages: int = 2000) -> DataFrame:
    """Generate about ``max_pages`` synthetic training rows (``html``, ``main_text``) from an unlabelled corpus.

    Source pages are sampled by hash, and :func:`generate_page` places their words in a random layout. In a small
    corpus, each source page is used several times. Null pages and pages without text are skipped.
    """
    rate = max_pages / max(pages.count(), 1)
    sources = pages.select(
        _sanitized_html().alias("text"), F.xxhash64("page_id", "html").alias("draw")
    )
    sources = sources.filter(F.col("draw") / 2.0**64 + 0.5 <= rate)
    num_variants = max(int(rate), 1)

    def generate_batch(batch: pa.RecordBatch) -> list:
        generated = []
        for html, page_hash in zip(
            batch["text"].to_pylist(), batch["draw"].to_pylist()
        ):
            if words := [
                word for block in leaf_blocks(html) for word in block.text.split()
            ]:
                generated += [
                    generate_page(words, page_hash * num_variants + i)
                    for i in range(num_variants)
                ]
        return [[page[column] for page in generated] for column in range(2)]

    return map_slices(sources, generate_batch, "html string, main_text string")


def train_extractor(labelled_pages: DataFrame, *, max_chains: int = 4000) -> ChainCrf:
    """Train a CRF on pages with ``html`` and ``main_text``, where ``main_text`` has one line per article block.

    Executors parse each page into its full block sequence, and the model is fitted on at most ``max_chains`` sequences,
    sampled by hash. Null pages are skipped, and a null ``main_text`` means that the page has no article.
    """
    pages = labelled_pages.select(
        _sanitized_html().alias("text"), text_or_empty("main_text").alias("main_text")
    )
    chains = map_slices(
        pages,
        _build_labelled_chains,
        "names array<string>, places array<array<int>>, labels array<boolean>",
    )
    sample = (
        chains.orderBy(F.xxhash64("names", "labels"))
        .limit(max_chains)
        .toArrow()
        .to_pydict()
    )
    features = [
        [[names[i] for i in indices] for indices in chain]
        for names, chain, _ in zip(*sample.values())
    ]
    return ChainCrf.fit(features, sample["labels"])


def extract_main_text(pages: DataFrame, extractor: ChainCrf) -> DataFrame:
    """Replace ``html`` with ``text``, which holds the blocks labelled as main text, one per line in page order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Null, empty or
    text-free HTML yields an empty string, and malformed HTML is parsed on a best-effort basis. Rows are processed
    independently, so null and duplicate ids pass through, as do all other columns except an existing ``text``, which is
    overwritten. Pages may be any length, empty input yields empty output, and an untrained extractor keeps every block.
    """
    extract_udf = make_text_udf(partial(_extract_texts, extractor), "text string")
    return pages.withColumn("text", extract_udf(_sanitized_html())["text"]).drop("html")


def _sanitized_html() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))


def _extract_texts(extractor: ChainCrf, html: pa.Array) -> list:
    texts = []
    for blocks in map(leaf_blocks, html.to_pylist()):
        labels = extractor.decode(extract_block_features(blocks, extractor.weights))
        texts.append(
            "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)
        )
    return [texts]


def _build_labelled_chains(batch: pa.RecordBatch) -> tuple[list, list, list]:
    """Return each page's feature names, per-block indices into those names, and per-block labels."""
    feature_names = []
    feature_indices = []
    labels = []
    for html, main_text in zip(
        batch["text"].to_pylist(), batch["main_text"].to_pylist()
    ):
        if blocks := leaf_blocks(html):
            vocab, main_lines = {}, set(main_text.split("\n"))
            chain = map(sorted, extract_block_features(blocks))
            feature_indices.append(
                [
                    [vocab.setdefault(name, len(vocab)) for name in features]
                    for features in chain
                ]
            )
            feature_names.append(list(vocab))
            labels.append([block.text in main_lines for block in blocks])
    return feature_names, feature_indices, labels
