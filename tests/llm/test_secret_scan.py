"""Tests for secret scanning. All credentials here are fake."""

import hashlib
import random
import re

import pytest

from guichet.llm import randomness
from guichet.llm.queries import secret_spans
from guichet.llm.randomness import ENCODINGS, infer_encoding
from guichet.llm.secret_scan import calibrate_cutoffs, find_secrets
from tests.llm.corpora import values_ordered_by_id, documents, generate_text


def random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    alphabet = "".join(ENCODINGS[encoding])
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_rules_return_ordered_code_point_spans(spark, tmp_path):
    cases = {
        "😀é PassWord = 'abc.def=ghi-jk'": "assign:3:29",
        'api_key":"0000000000000000aa"': "assign:0:28,hex:10:28",
        "token=AKIAAAAAAAAAAAAAAA": "assign:0:24,access:6:24",
        "AKIAAAAAAAAAAAAAA 000000000000000 secret=short": "",
        "secret=token: abcabcabcabc": "",
        "toKen=abcabcabcabc token\t=abcabcabcabc": "",
        "aaaaaaaaaaaaaaaaGbbbbbbbbbbbbbbbb": "hex:0:16,hex:17:33",
        "use q7Zt0LmV3xRb9KpW2sYe6HdA here": "random:4:28",
        None: "",
    }
    documents(spark, cases).write.parquet(str(tmp_path / "documents.parquet"))
    for row, spans in zip(
        sorted(secret_spans(spark, str(tmp_path)).collect()), cases.values()
    ):
        assert row.spans == spans
        assert row[1:4] == tuple(
            spans.count(kind) for kind in ("assign", "access", "hex")
        )
        rule_spans = "" if "random" in spans else spans
        assert row.base_sha256 == hashlib.sha256(rule_spans.encode()).hexdigest()


def test_assignment_span_starts_at_keyword_and_reports_secret_offset(spark):
    text = "é my_Token' : 'abc.def=ghi-jk' passwd=elevenchars 000000000000000apikey=zzzzzzzzzzzz"
    [spans] = values_ordered_by_id(find_secrets(documents(spark, [text])), "secrets")
    assert [
        (s.kind, text[s.start : s.end], text[s.secret_start : s.end]) for s in spans
    ] == [
        ("assign", "Token' : 'abc.def=ghi-jk", "abc.def=ghi-jk"),
        ("hex", "000000000000000a", "000000000000000a"),
        ("assign", "apikey=zzzzzzzzzzzz", "zzzzzzzzzzzz"),
    ]


def test_counts_and_digests_match_regex_reference_on_fuzzed_texts(spark, tmp_path):
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ai)({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    fragments = [
        "token=",
        "PassWd",
        "Secret",
        "API_key: ",
        "apikey",
        "password",
        "\u017fecret=",
    ]
    fragments += [
        "to\u212aen=",
        "AKIA",
        "akia",
        "AKIAQ7ZT0LM",
        "0123456",
        "deadbeef",
        "Zt0LmV",
    ]
    fragments += " \t\n\0:=\"'+/_.-é😀"
    rng = random.Random(1)
    texts = [None, *("".join(rng.choices(fragments, k=n % 200)) for n in range(3000))]

    def compute_expected(text: str) -> tuple:
        matches = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                rules.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in matches
        )
        return (
            *map(serialized_spans.count, rules),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in rows] == [
        compute_expected(text or "") for text in texts
    ]
    assert all(sum(row[f"n_{kind}"] for row in rows) > 100 for kind in rules)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_tokens_have_nearly_uniform_p_values(encoding):
    assert infer_encoding(random_tokens(encoding, 400, 1)[0]) == encoding
    p_values = [
        randomness.randomness_p_value(token, encoding)
        for token in random_tokens(encoding, 32, 2000)
    ]
    for alpha in (0.01, 0.125, 0.5):
        assert sum(p_value < alpha for p_value in p_values) / 2000 == pytest.approx(
            alpha, abs=0.05
        )


@pytest.mark.parametrize(
    ("test", "token"),
    [
        (randomness.uniformity, "aQ3Qa3a3QQa33aQaQ3a3Qa3Q"),
        (randomness.runs, "qwhzmcxpkMZAQWJTYB5093718"),
        (randomness.serial_correlation, "A9B8C7D6E5F4G3H2I1J0KzLy"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, token):
    assert test(token, ENCODINGS["base62"]) < 1e-4


def test_detects_unlabeled_keys_but_not_identifiers_or_paths(spark):
    keys = [
        token
        for encoding in ("upper_hex", "base32", "base62", "base64", "base64url")
        for length in (24, 40, 100)
        for token in random_tokens(encoding, length, 60)
    ]
    non_secrets = [
        name
        for words in (
            generate_text(seed, 4 + seed % 4, "ka").split() for seed in range(500)
        )
        for name in (
            "".join(words),
            "".join(map(str.title, words)),
            "/".join(words) + "/2024",
        )
    ]
    non_secrets += [
        "internationalization",
        "AbstractSingletonProxyFactoryBean",
        "0" * 30 + "G",
    ]
    texts = [f"see {token} here" for token in keys + non_secrets]
    detected = [
        bool(spans)
        for spans in values_ordered_by_id(
            find_secrets(documents(spark, texts)), "secrets"
        )
    ]
    assert sum(detected[: len(keys)]) > 0.95 * len(keys)
    assert sum(detected[len(keys) :]) < 0.01 * len(non_secrets)


@pytest.mark.parametrize(
    "setting",
    [
        "é https://example.org/web_hooks/team-alerts/{}/send now",
        "use service_account_live_key_{}",
    ],
)
def test_detects_key_inside_path_or_after_prefix(spark, setting):
    keys = random_tokens("base62", 24, 200)
    identifiers = [
        "".join(map(str.title, generate_text(seed, 6).split())) for seed in range(200)
    ]
    spans_per_doc = values_ordered_by_id(
        find_secrets(documents(spark, map(setting.format, keys + identifiers))),
        "secrets",
    )
    start = setting.index("{}")
    covered = [
        any(s.start <= start and start + 24 <= s.end for s in spans)
        for spans in spans_per_doc
    ]
    assert sum(covered[:200]) >= 190
    assert not any(spans_per_doc[200:])


def test_excess_borderline_tokens_tighten_cutoff_only_for_their_length_bucket(spark):
    short_tokens = random_tokens("base62", 24, 20_000)
    long_tokens = random_tokens("base62", 80, 400)
    borderline_tokens = [
        token
        for token in short_tokens
        if 1e-3 < randomness.randomness_p_value(token, "base62") < 1 / 64
    ]
    cutoffs_before = calibrate_cutoffs(
        documents(spark, short_tokens[:400] + long_tokens)
    )
    cutoffs_after = calibrate_cutoffs(
        documents(spark, short_tokens[:400] + long_tokens + borderline_tokens)
    )
    assert cutoffs_after["base62", 9] < 6 <= cutoffs_before["base62", 9]
    assert cutoffs_after["base62", 12] == cutoffs_before["base62", 12]
