"""Detect and redact personal data (PII) using regex patterns, validators and context-based scoring.

Each PII type has a :class:`Recognizer`. Types that are reliably identified by their format or checksum have a base
score that context cannot push below the default threshold. Types that resemble ordinary numbers start below it and are
reported only near a supporting context word. Texts are processed in the scan stage, so no shuffle is needed.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.llm import validators
from replaylake.llm.batches import make_text_udf
from replaylake.llm.rows import text_or_empty

MIN_SCORE = 0.5

# Size of the context window on each side of a span, in code points, and the score adjustment for a context word in it.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CONTEXT_WEIGHT = 0.3

# Match whole words only. Words truncated by the context window are skipped.
_CONTEXT_WORD_PATTERN = re.compile(r"(?<![^\W\d_])[^\W\d_]+")

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, score: double>>"
)

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one ``kind`` of personal data.

    Candidates are the leftmost, non-overlapping matches of ``pattern``. A candidate that fails the ``confirms``
    validator is dropped, and no part of it is matched again. The rest get the base ``score``, which is raised if a
    ``supporting`` word is nearby and lowered if an ``opposing`` word is.

    Two optional fields improve performance without affecting results. ``cue`` is an RE2 prefilter: texts that do not
    match it are skipped. If ``pattern`` starts with a run of the character class ``opens_with``, a failed run is not
    retried from each of its characters, which would take quadratic time.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[str], bool] = bool
    supporting: str = ""
    opposing: str = ""
    cue: str = ""
    opens_with: str | None = None

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated spans in ``text`` from left to right, regardless of score."""
        supporting = self.supporting.split()
        opposing = self.opposing.split()
        for match in self._proposals(text):
            if self.confirms(match[0]):
                context_words = _get_context_words(text, *match.span())
                sign = context_words.isdisjoint(opposing) - context_words.isdisjoint(
                    supporting
                )
                yield self.kind, *match.span(), round(
                    min(max(self.score + sign * _CONTEXT_WEIGHT, 0.0), 1.0), 6
                )

    def _proposals(self, text: str) -> Iterator[re.Match]:
        regex = re.compile(self.pattern)
        run_start_regex = (
            re.compile(f"(?<!{self.opens_with})(?:{self.pattern})")
            if self.opens_with
            else regex
        )
        match = run_start_regex.search(text)
        while match and match[0]:
            yield match
            match = regex.match(text, match.end()) or run_start_regex.search(
                text, match.end()
            )


# Context words in English, German, French and Spanish.
_CARD_WORDS = (
    "card credit debit visa mastercard amex payment karte kreditkarte carte tarjeta"
)
_PHONE_WORDS = "phone telephone tel call mobile cell fax telefon handy téléphone portable teléfono móvil"
_SERIAL_WORDS = "order invoice serial tracking isbn ean sku bestellung rechnung commande facture pedido factura"

# Number boundaries: reject matches that are adjacent to a letter, a digit or another group of digits.
_NUMBER_START = r"(?<![0-9A-Za-z+])(?<![0-9][ ./-])"
_NUMBER_END = r"(?![0-9A-Za-z]|[./-][0-9])"

EMAIL = Recognizer(
    "email",
    r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    score=0.85,
    supporting="email mail mailto contact write kontakt courriel correo",
    opposing="git ssh scp",
    cue=r"@[A-Za-z0-9-]+\.",
    opens_with="[A-Za-z0-9._%+-]",
)
IP_ADDRESS = Recognizer(
    "ip",
    r"[0-9]++(?:\.[0-9]++){3}",
    score=0.8,
    confirms=validators.is_dotted_quad,
    supporting="ip address host client login adresse dirección",
    opposing="version release build section versión",
    cue=r"[0-9](\.[0-9]+){3}",
    opens_with="[0-9]",
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    score=0.8,
    confirms=lambda number: validators.has_digits(number, 16, 19)
    and validators.passes_luhn(number),
    supporting=_CARD_WORDS,
    opposing=_SERIAL_WORDS,
    cue=r"[0-9]([ -]?[0-9]){15}",
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    score=0.8,
    confirms=partial(validators.has_digits, fewest=8, most=15),
    supporting=_PHONE_WORDS,
    opposing=_SERIAL_WORDS,
    cue=r"\+[0-9]",
)

# These four always meet the default threshold, regardless of context.
CORE_RECOGNIZERS = (EMAIL, IP_ADDRESS, CARD, PHONE)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,4}))\b",
        score=0.9,
        confirms=validators.is_iban,
        supporting="iban account bank transfer konto compte virement cuenta",
        cue=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
    ),
    Recognizer(
        "short_card",
        rf"{_NUMBER_START}3[04-8](?:[ -]?[0-9]){{12,13}}(?![ -]?[0-9]|[A-Za-z])",
        score=0.6,
        confirms=validators.passes_luhn,
        supporting=_CARD_WORDS,
        opposing=f"{_SERIAL_WORDS} imei",
        cue=r"3([ -]?[0-9]){13}",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])",
        score=0.7,
        confirms=validators.is_ipv6,
        supporting=f"{IP_ADDRESS.supporting} ipv",
        opposing="fingerprint checksum",
        cue=r"[0-9A-Fa-f]{4}(:[0-9A-Fa-f]{0,4}){3}",
    ),
    Recognizer(
        "french_insurance_number",
        rf"{_NUMBER_START}[12] ?[0-9]{{2}} ?[01][0-9] ?[0-9][0-9AB] ?[0-9]{{3}} ?[0-9]{{3}} ?[0-9]{{2}}{_NUMBER_END}",
        score=0.6,
        confirms=validators.is_french_insurance_number,
        supporting="nir insee sécurité sociale",
        opposing=_SERIAL_WORDS,
        cue=r"[0-9]{3} ?[0-9]{3} ?[0-9]{2}",
    ),
    Recognizer(
        "spanish_id",
        rf"{_NUMBER_START}[0-9XYZ][0-9]{{7}}-?[A-Z]{_NUMBER_END}",
        score=0.6,
        confirms=validators.is_spanish_id,
        supporting="dni nie nif documento identidad",
        opposing=_SERIAL_WORDS,
        cue=r"[0-9]{7}-?[A-Z]",
    ),
    Recognizer(
        "social_security_number",
        rf"{_NUMBER_START}(?!000|666|9)[0-9]{{3}}([ -])(?!00)[0-9]{{2}}\1(?!0000)[0-9]{{4}}{_NUMBER_END}",
        score=0.4,
        supporting="ssn social security taxpayer",
        opposing=_SERIAL_WORDS,
        cue=r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
    ),
    Recognizer(
        "local_phone",
        rf"{_NUMBER_START}(?<!\) )(?<![0-9] \()(?:\([0-9]{{2,5}}\) ?)?[0-9]{{2,5}}(?:[ ./-][0-9]{{2,8}}){{1,4}}+"
        + _NUMBER_END,
        score=0.3,
        confirms=lambda number: validators.has_digits(number, 7, 12)
        and not validators.is_date(number),
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_WORDS,
        cue=r"[0-9]{2}[ ./-][0-9]{2}",
    ),
    Recognizer(
        "birth_date",
        rf"{_NUMBER_START}[0-9]{{1,4}}([./-])[0-9]{{1,2}}\1[0-9]{{1,4}}{_NUMBER_END}",
        score=0.3,
        confirms=validators.is_date,
        supporting="born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
        cue=r"[0-9][./-][0-9]{1,2}[./-][0-9]",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and the ``spans`` that score at least ``min_score``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``score``. Spans are ordered by
    recognizer, then by start. Recognizers run independently, so if two match the same text, both spans are reported.

    A null or empty text has no spans. Null and duplicate ids pass through, other columns are ignored, running time is
    linear in the text length, and empty input yields empty output.
    """
    detect_udf = make_text_udf(
        lambda texts: [_detect_spans(texts, recognizers, min_score)], _SPANS_SCHEMA
    )
    return docs.select("doc_id", detect_udf(_sanitized_text())["spans"].alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a ``<KIND>`` placeholder.

    Overlapping spans are merged and take the kind of the earliest span, with ties broken by recognizer order. All rows
    and columns are preserved, and a null text stays null.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [
            list(
                map(
                    _redact_spans,
                    texts.to_pylist(),
                    _detect_spans(texts, recognizers, min_score),
                )
            )
        ]

    redacted = make_text_udf(redact_batch, "text string")(_sanitized_text())["text"]
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))


def _sanitized_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    """Return the spans for each text. A combined ``cue`` regex filters out most texts before per-recognizer checks."""

    def find_matching_indices(strings: pa.Array, pattern: str) -> np.ndarray:
        return np.flatnonzero(
            pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
        )

    spans = [[] for _ in range(len(texts))]
    indices = find_matching_indices(
        texts, "|".join(f"(?:{recognizer.cue})" for recognizer in recognizers)
    )
    candidates = texts.take(indices)
    for recognizer in recognizers:
        for i in find_matching_indices(candidates, recognizer.cue):
            spans[indices[i]] += [
                span
                for span in recognizer.spans(candidates[i].as_py())
                if span[-1] >= min_score
            ]
    return spans


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    before = _CONTEXT_WORD_PATTERN.findall(text, max(start - _CONTEXT_BEFORE, 0), start)
    window_end = end + _CONTEXT_AFTER
    after = [
        word[0]
        for word in _CONTEXT_WORD_PATTERN.finditer(text, end, window_end + 1)
        if word.end() <= window_end
    ]
    return {word.lower() for word in before + after}


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
