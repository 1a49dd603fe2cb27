"""Secret detection using known patterns and statistical randomness tests.

Random tokens have uniform p-values, while those of words, names and paths cluster near 0. The
spread of that cluster depends on a token's encoding and length, since the tests have little power
on short tokens. A cutoff is therefore calibrated on the whole corpus for each encoding and length
class: the lowest p-value at which the estimated false discovery rate is acceptable (Storey, 2002).
"""

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guichet.llm.kernels import apply_text_kernel
from guichet.llm.randomness import infer_encoding, randomness_p_value
from guichet.llm.rows import pack_rows, unpack_rows


class SecretRule(NamedTuple):
    """A regex whose only capture group, the secret, must have at least `shortest` characters."""

    pattern: str
    shortest: int


# Credential assignments, cloud access key ids and hexadecimal keys.
SECRET_RULES = {
    "assign": SecretRule(
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": SecretRule(r"(AKIA[A-Z0-9]+)", 18),
    "hex": SecretRule(r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"
FALSE_DISCOVERY_RATE = 0.05

_TOKEN_RULE = SecretRule(r"([A-Za-z0-9+/_-]{20,})", 20)
_TOKEN_PART_PATTERN = re.compile(r"([A-Za-z0-9]{20,})")

# A token's grade is floor(-log2(p)). Very few non-random tokens meet the high-confidence grade
# (p > 1/8), and almost all random tokens fall within the maximum grade (p > 1/8192).
_HIGH_CONFIDENCE_GRADE = 2
_MAX_GRADE = 12

# The highest grade classified as random, keyed by encoding and length class.
Cutoffs = Mapping[tuple[str, int], int]


class _GradedToken(NamedTuple):
    encoding: str
    length_class: int
    grade: int


def calibrate_cutoffs(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Cutoffs:
    """Compute the grade cutoffs for a corpus in one pass. There are at most a few hundred.

    The count of high-confidence tokens estimates how many random tokens a stratum has, and so how
    many are expected up to any higher grade. Any excess counts as false discoveries. Each distinct
    token is counted once, so duplicate documents cannot shift a cutoff.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        tokens_by_row = [[] for _ in range(len(texts))]
        for row_index, match, token in _iter_graded_tokens(texts):
            tokens_by_row[row_index].append((match[1], *token))
        types = [pa.string(), pa.string(), pa.int32(), pa.int32()]
        return pa.array(
            tokens_by_row,
            pa.list_(pa.struct(zip(["token", *_GradedToken._fields], types))),
        )

    schema = (
        "array<struct<token: string, encoding: string, length_class: int, grade: int>>"
    )
    tokens = documents.select(F.inline(apply_text_kernel(kernel, schema, "text")))
    counts = tokens.groupBy(*_GradedToken._fields).agg(
        F.count_distinct(F.xxhash64("token")).alias("n")
    )

    def random_grade_cdf(grade: Column) -> Column:
        return 1 - F.pow(0.5, grade + 1)

    stratum = Window.partitionBy("encoding", "length_class")
    confident_count = F.sum(
        F.when(F.col("grade") <= _HIGH_CONFIDENCE_GRADE, F.col("n")).otherwise(0)
    ).over(stratum)
    expected_count = (
        (confident_count + 1)
        / random_grade_cdf(F.lit(_HIGH_CONFIDENCE_GRADE))
        * random_grade_cdf(F.col("grade"))
    )
    observed_count = F.sum("n").over(stratum.orderBy("grade"))
    cutoffs = (
        counts.withColumn("false_share", 1 - expected_count / observed_count)
        .filter(F.col("false_share") <= false_discovery_rate)
        .groupBy("encoding", "length_class")
        .agg(F.max("grade"))
    )
    return {
        (encoding, length_class): grade
        for encoding, length_class, grade in cutoffs.collect()
    }


def find_secrets(documents: DataFrame, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each finding in ``text``.

    A finding spans the whole match, so an assignment includes the credential's name. The secret
    itself begins at ``secret_start``.

    Offsets are in code points and the end is exclusive. Findings are sorted by start, then in
    `SECRET_RULES` order. Findings of the same kind never overlap, and a `RANDOM_KIND` token is
    reported only if no rule match fully covers it. If `cutoffs` is omitted, `calibrate_cutoffs`
    computes them in an extra pass over the documents.

    All rows are preserved and each text is scanned in full. Null or empty texts have no findings,
    and identical texts have identical findings. Empty input produces empty output.
    """
    cutoffs = calibrate_cutoffs(documents) if cutoffs is None else cutoffs

    def kernel(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, rule in SECRET_RULES.items():
            for row_index, match in _iter_matches(texts, rule):
                spans_by_row[row_index].append((kind, *match.span(), match.start(1)))
        for row_index, match, token in _iter_graded_tokens(texts):
            if token.grade <= cutoffs.get(
                (token.encoding, token.length_class), _HIGH_CONFIDENCE_GRADE
            ):
                spans_by_row[row_index].append(
                    (RANDOM_KIND, *match.span(), match.start(1))
                )
        offset_fields = dict.fromkeys(["start", "end", "secret_start"], pa.int32())
        span_type = pa.struct({"kind": pa.string(), **offset_fields})
        return pa.array(
            [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_row],
            pa.list_(span_type),
        )

    schema = "array<struct<kind: string, start: int, end: int, secret_start: int>>"
    findings = apply_text_kernel(kernel, schema, "text")
    return unpack_rows(pack_rows(documents, findings.alias("found")), secrets="found")


def _iter_matches(texts: pa.Array, rule: SecretRule) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering in Arrow so Python scans only matching texts."""
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, rule.pattern)
    ).to_pylist():
        for match in re.finditer(rule.pattern, texts[row_index].as_py(), re.ASCII):
            if len(match[1]) >= rule.shortest:
                yield row_index, match


def _iter_graded_tokens(
    texts: pa.Array,
) -> Iterator[tuple[int, re.Match, _GradedToken]]:
    """Yield (row index, match, graded token) for each token that could be random.

    Words in a path or prefix can mask an embedded key, so unless a token is random with high
    confidence, its long alphanumeric parts are also tested separately.
    """
    for row_index, match in _iter_matches(texts, _TOKEN_RULE):
        if graded_token := _grade_token(match[1]):
            yield row_index, match, graded_token
        if not match[1].isalnum() and (
            not graded_token or graded_token.grade > _HIGH_CONFIDENCE_GRADE
        ):
            for part_match in _TOKEN_PART_PATTERN.finditer(
                match.string, *match.span(1)
            ):
                if graded_part := _grade_token(part_match[1]):
                    yield row_index, part_match, graded_part


def _grade_token(token: str) -> _GradedToken | None:
    """Grade a token, or return None if it cannot be random.

    Length classes are logarithmic, with two classes per doubling of length.
    """
    if encoding := infer_encoding(token):
        grade = int(-math.log2(randomness_p_value(token, encoding)))
        if grade <= _MAX_GRADE:
            return _GradedToken(encoding, int(2 * math.log2(len(token))), grade)
    return None


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int, int]],
) -> Iterator[tuple[str, int, int, int]]:
    max_end = 0
    for kind, start, end, secret_start in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end, secret_start
        max_end = max(max_end, end)
