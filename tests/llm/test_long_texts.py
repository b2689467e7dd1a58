"""Tests for the peak memory usage of a Python worker processing a synthetic 50 MB text."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from replaylake.llm import language_model, main_text
from replaylake.llm.chain_crf import ChainCrf
from replaylake.llm.language_id import LanguageClassifier
from tests.llm.corpus import generate_text

PARAGRAPH = f"<p>{generate_text(0, 100)}</p>\n"
PROC_STATUS_PATH = Path("/proc/self/status")


def count_and_ask(texts: pa.Array) -> None:
    for chunk in language_model._split_into_chunks(2, pa.record_batch({"text": texts})):
        language_model._count_ngrams(2, 256, chunk)
        language_model._build_lookup_requests(
            2,
            256,
            64,
            pa.record_batch(
                list(language_model._pack_batch(chunk)), ["parcel", "text"]
            ),
        )


def identify(texts: pa.Array) -> None:
    LanguageClassifier(
        [("de",), ("fr",)], {(("de",), ("fr",)): np.ones(1 << 14)}
    ).predict(texts)


def extract(texts: pa.Array) -> None:
    main_text._extract_texts(ChainCrf.fit([], []), texts)


def peak_megabytes(work) -> float:
    work(pa.array([PARAGRAPH * (50_000_000 // len(PARAGRAPH))]))
    return int(PROC_STATUS_PATH.read_text().partition("VmHWM:")[2].split()[0]) / 1024


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="the peak is read from Linux's process table"
)
@pytest.mark.parametrize("work", [count_and_ask, identify, extract])
def test_peak_memory_stays_under_600_mb(work):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        assert pool.submit(peak_megabytes, work).result() < 600
