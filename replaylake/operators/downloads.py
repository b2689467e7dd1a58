"""Resolve replay download outcomes from the landed HTTP responses of the replay hosts."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.operators.lookup import broadcast_join_in_chunks
from replaylake.workspace import checkpoint

# HTTP status codes that are followed as redirects.
REDIRECT_STATUS_CODES = (301, 302, 303, 307, 308)


def resolve_final_responses(
    requests: DataFrame,
    responses: DataFrame,
    max_redirects: int = 30,
    timeout_seconds: float = 120.0,
) -> DataFrame:
    """Follow redirects from each ``replay_url`` and add ``final_url``, ``http_status`` and ``outcome``.

    Response bodies are not read, so ``outcome`` is null when it depends on the body.
    """
    status = F.col("status")
    has_response = status.isNotNull() & ~(
        F.nanvl("wait_seconds", F.lit(0.0)) > timeout_seconds
    ).eqNullSafe(True)
    outcome = (
        F.when(~has_response, "no_answer")
        .when(_is_redirect(), "too_many_redirects")
        .when(status.between(400, 599), "http_error")
    )
    redirects = responses.filter(has_response & _is_redirect()).select(
        "url", F.col("location").alias("final_url")
    )
    resolved = _follow_redirects(
        requests.withColumn("final_url", F.col("replay_url")), redirects, max_redirects
    )
    return resolved.join(responses, F.col("final_url") == F.col("url"), "left").select(
        *resolved.columns,
        F.when(has_response, status).alias("http_status"),
        outcome.alias("outcome")
    )


def iter_download_results(
    resolved: DataFrame, responses: DataFrame
) -> Iterator[DataFrame]:
    """Yield the ``outcome`` of each pending match in chunks, with the ``body`` if the download is complete.

    ``resolved`` is the materialized output of :func:`resolve_final_responses`. Its URLs are broadcast to the scan of
    the responses one chunk at a time, so bodies are never shuffled.
    """
    body_size = F.zeroifnull(F.octet_length("body"))
    outcome = (
        F.when(body_size < F.col("content_length"), "cut_off")
        .when(body_size == 0, "empty")
        .otherwise("downloaded")
    )
    body = F.when(outcome == "downloaded", F.col("body"))
    pending = resolved.filter(F.isnull("outcome")).select(
        "match_id", F.col("final_url").alias("url")
    )
    for chunk in broadcast_join_in_chunks(responses, pending, "url"):
        yield chunk.select("match_id", outcome.alias("outcome"), body.alias("body"))


def _is_redirect() -> Column:
    return F.col("status").isin(*REDIRECT_STATUS_CODES) & (F.col("location") != "")


def _follow_redirects(
    requests: DataFrame, redirects: DataFrame, max_hops: int
) -> DataFrame:
    """Advance ``final_url`` by up to ``max_hops`` redirects. Pointer doubling keeps the join count logarithmic."""

    def apply_redirects(df: DataFrame) -> DataFrame:
        joined = df.join(redirects.toDF("final_url", "onward"), "final_url", "left")
        return joined.withColumn("final_url", F.coalesce("onward", "final_url")).select(
            *df.columns
        )

    while max_hops:
        redirects = checkpoint(redirects)
        requests = apply_redirects(requests) if max_hops % 2 else requests
        redirects, max_hops = apply_redirects(redirects), max_hops // 2
    return requests
