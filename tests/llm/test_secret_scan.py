"""All keys, passwords and tokens in these tests are synthetic; most come from a seeded RNG."""

import base64
import hashlib
import itertools
import math
import random
import re
import statistics
import textwrap
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallymill.llm import jobs
from tallymill.llm.randomness import ENCODINGS, run_randomness_tests
from tallymill.llm.secret_scan import (
    KINDS,
    LEVELS_PER_UNIT,
    fit_thresholds,
    scan_secrets,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
WORDS = """get set user account request handler factory stream buffer value default session manager
    partition window column builder context listener schema table index report daily revenue config
    source target remote local thread pool queue message header image folder""".split()


def known_forms(text):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def random_token(rng, encoding, length):
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


def random_identifier(rng):
    words = rng.sample(WORDS, rng.randint(4, 7)) + [str(rng.randrange(3000))] * (
        rng.random() < 0.3
    )
    separator, convert_case = rng.choice(
        [
            ("", str.title),
            ("", str.lower),
            ("_", str.upper),
            ("-", str.lower),
            ("/", str.lower),
        ]
    )
    return separator.join(map(convert_case, words))


def run_battery(spark, tokens):
    tokens_df = spark.createDataFrame([(token,) for token in tokens], "token string")
    return dict(
        tokens_df.select("token", run_randomness_tests(F.col("token"))).collect()
    )


def collect_spans(scanned_df, kinds=KINDS):
    return {
        row.doc_id: [tuple(span[:3]) for span in row.secret_spans if span.kind in kinds]
        for row in scanned_df.select("doc_id", "secret_spans").collect()
    }


def test_randomness_statistics_match_reference_formulas(spark):
    rng = random.Random(1)
    tokens = [
        random_token(rng, name, rng.randint(3, 300))
        for name in ENCODINGS
        for _ in range(8)
    ]
    results = run_battery(
        spark, [*tokens, "a" * 40, "", "ab", "not a token", "é" * 30, None]
    )
    assert [
        results.pop(invalid) for invalid in ("", "ab", "not a token", "é" * 30, None)
    ] == [None] * 5
    for token, result in results.items():
        name, alphabet = next(
            item for item in ENCODINGS.items() if set(token) <= set(item[1])
        )
        expected, midpoint = len(token) / len(alphabet), (len(alphabet) - 1) / 2
        deviations = [alphabet.index(symbol) - midpoint for symbol in token]
        autocovariance = statistics.fmean(
            a * b for a, b in itertools.pairwise(deviations)
        )
        assert (result.encoding, result.length) == (name, len(token))
        assert tuple(result.statistics) == pytest.approx(
            (
                sum(
                    (token.count(symbol) - expected) ** 2 / expected
                    for symbol in alphabet
                ),
                len(
                    list(itertools.groupby(token, lambda c: (c.isupper(), c.islower())))
                ),
                len(list(itertools.groupby(token, lambda c: c in "aeiouAEIOU"))),
                autocovariance / statistics.pvariance(range(len(alphabet))),
            )
        )


def test_randomness_tests_accept_uniform_tokens_and_reject_patterns(spark):
    rng = random.Random(2)
    keys = [
        random_token(rng, name, size)
        for name in ENCODINGS
        for size in (24, 64)
        for _ in range(40)
    ]
    patterns = [
        ENCODINGS["base64"],
        "0123456789abcdef" * 3,
        "a1" * 20,
        "deadbeef" * 5,
        "x" * 30,
        "".join(sorted(random_token(rng, "base62", 40))),
        "aB3" * 12,
    ]
    results = run_battery(spark, keys + patterns)
    assert 3 < statistics.fmean(results[key].misfit for key in keys) < 4.5
    assert sum(results[key].evidence is None for key in keys) <= 3
    assert [
        pattern for pattern in patterns if results[pattern].evidence is not None
    ] == []


def test_scan_matches_benjamini_hochberg_and_flags_keys(spark):
    rng = random.Random(3)
    encodings = [
        "hex",
        "upper_hex",
        "base32",
        "base36",
        "base62",
        "base64",
        "base64url",
    ]
    keys = [
        random_token(rng, name, size)
        for name in encodings
        for size in sorted([32, 40, 86] * 15)
    ]
    identifiers = [
        name for _ in range(3000) if len(name := random_identifier(rng)) >= 20
    ]
    tokens = keys + identifiers + [random_token(rng, "base62", 20) for _ in range(50)]
    docs = documents(
        spark,
        [(i, f"ü {token}== {generate_text(i, 3)}") for i, token in enumerate(tokens)],
    )
    actual = collect_spans(scan_secrets(docs), ["random"])
    flagged = {tokens[i] for i, spans in actual.items() if spans}
    segments = {token: list(re.finditer("[A-Za-z0-9]{20,}", token)) for token in tokens}
    inconclusive = [
        t
        for t, result in run_battery(spark, tokens).items()
        if (result.evidence or 0) < 10
    ]
    candidates = tokens + [
        segment[0] for token in inconclusive for segment in segments[token]
    ]

    strata, expected = defaultdict(list), set()
    for token, result in run_battery(spark, candidates).items():
        score = min(
            10,
            max(
                0,
                math.floor((result.evidence or 0) * LEVELS_PER_UNIT) / LEVELS_PER_UNIT,
            ),
        )
        p_value = statistics.NormalDist().cdf(-score)
        strata[result.encoding, len(token).bit_length()].append((p_value, token))
    for stratum in map(sorted, strata.values()):
        passing_ranks = (
            k for k, (p, _) in enumerate(stratum, 1) if p <= 0.001 * k / len(stratum)
        )
        expected.update(token for _, token in stratum[: max(passing_ranks, default=0)])
    for i, token in enumerate(tokens):
        segment_spans = [
            segment.span() for segment in segments[token] if segment[0] in expected
        ]
        spans = [(0, len(token))] if token in expected else segment_spans
        assert actual[i] == [("random", 2 + start, 2 + end) for start, end in spans]
    assert len(flagged & set(keys)) >= 0.95 * len(keys)
    assert len(flagged & set(identifiers)) <= 1


def test_detects_keys_in_paths_and_after_prefixes(spark):
    rng = random.Random(7)
    templates = [
        "😀 https://example.org/services/incoming/hooks/{}/messages",
        "production_service_account_{}",
        "{}-daily-revenue-report-builder.",
        "/var/lib/sessions/{0}/attachments/{0}",
    ]
    cases = [
        (template, random_token(rng, "base62", 36))
        for template in templates
        for _ in range(25)
    ]
    texts = [template.format(key) for template, key in cases]
    benign_texts = [
        template.format(random_identifier(rng))
        for template in templates
        for _ in range(100)
    ]
    scanned_df = scan_secrets(documents(spark, enumerate(texts + benign_texts)))
    redacted = [row.redacted_text for row in scanned_df.orderBy("doc_id").collect()]
    pairs = list(zip(cases, redacted))
    assert sum(key not in text for (_, key), text in pairs) >= 95
    assert (
        sum(text == template.format("[SECRET]") for (template, _), text in pairs) >= 50
    )
    assert (
        sum(
            before != after
            for before, after in zip(benign_texts, redacted[len(texts) :])
        )
        <= 1
    )


def test_redacts_every_line_of_wrapped_key(spark):
    rng = random.Random(11)
    blocks = [
        (
            ["-----BEGIN KEY-----", *textwrap.wrap(text, width), "-----END KEY-----"],
            separator,
        )
        for width, separator in [(64, "\n"), (76, "\r\n"), (64, "\n    "), (64, "\\n")]
        for trailing_bytes in range(1, 15)
        for text in [
            base64.b64encode(rng.randbytes(width * 3 // 2 + trailing_bytes)).decode()
        ]
    ]
    line = random_token(rng, "base64", 64)
    suffixes = ["\nNext", "\nDEBUG=1", "\nKEY=value", "\nabc", "\n\n-----END", " abc="]
    texts = [separator.join(lines) for lines, separator in blocks] + [
        line + suffix for suffix in suffixes
    ]
    scanned_df = scan_secrets(documents(spark, enumerate(texts))).orderBy("doc_id")
    redacted = [row.redacted_text for row in scanned_df.collect()]
    for text in redacted[: len(blocks)]:
        assert re.fullmatch(
            r"-----BEGIN KEY-----(\[SECRET]|\s|\\n?)+-----END KEY-----", text
        )
    assert redacted[len(blocks) :] == ["[SECRET]" + suffix for suffix in suffixes]


def test_large_blob_is_one_detection_and_does_not_relax_thresholds(spark):
    blob = base64.b64encode(random.Random(12).randbytes(750_000)).decode()
    docs = documents(spark, [(1, f"data:image/png;base64,{blob} alt")])
    thresholds = fit_thresholds(docs)
    assert list(thresholds) == ["base64/524288"]
    result = scan_secrets(docs, thresholds).first()
    assert result.redacted_text == "data:image/png;base64,[SECRET] alt"


def test_duplicates_do_not_affect_thresholds(spark):
    rng = random.Random(4)
    rows = [
        (1, random_token(rng, "base62", 40)),
        (2, "DailyRevenueReportBuilderFactory2024"),
    ]
    thresholds = fit_thresholds(documents(spark, rows))
    assert list(thresholds) == ["base62/32"]
    assert fit_thresholds(documents(spark, rows + rows[1:] * 5000)) == thresholds
    with pytest.raises(ValueError):
        fit_thresholds(documents(spark, rows), 1)


def test_known_format_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        "'",
        '"',
    ]
    fragments += [
        "abc12",
        "x.y-z",
        "AKIA",
        "ABCD2345",
        "0123abcdef00",
        "😀",
        "\n",
        "token=",
        " = ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [
        "token=token = abcdefg",
        "AKIA" + "1" * 30,
        "secret:" + "ab" * 12,
        "a" * 23,
    ]
    texts += [
        pad * n + "AKIA" + "1" * 16 + pad * (n % 2)
        for pad in " \n😀"
        for n in range(45)
    ]
    actual = collect_spans(scan_secrets(documents(spark, enumerate(texts)), {}))
    assert actual == dict(enumerate(map(known_forms, texts)))
    assert len(Counter(span[0] for spans in actual.values() for span in spans)) == 3


def test_redaction_handles_edge_case_rows(spark):
    rng = random.Random(6)
    key = random_token(rng, "base62", 44)
    blob = random_token(rng, "base64", 300_000)
    digests = " ".join(random_token(rng, "hex", 32) for _ in range(5000))
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, f"😀 {key}.", "😀 [SECRET]."),
        (3, f'Token: "{key}" ok', 'Token: "[SECRET]" ok'),
        (3, f'Token: "{key}" ok', 'Token: "[SECRET]" ok'),
        (4, "pi is 314159265358979323846", "pi is 314159265358979323846"),
        (5, "word " * 200_000 + blob, "word " * 200_000 + "[SECRET]"),
        (6, digests, " ".join(["[SECRET]"] * 5000)),
    ]
    docs = documents(spark, [case[:2] for case in cases]).withColumn(
        "secret_spans", F.lit(0)
    )
    scanned_df = scan_secrets(docs)
    assert Counter(
        scanned_df.select("doc_id", "text", "redacted_text").collect()
    ) == Counter(cases)
    assert_extra_columns_preserved(scanned_df.filter("doc_id < 3"))
    assert scan_secrets(documents(spark, [])).collect() == []


def test_job_reports_known_formats_and_ignores_prose(spark):
    texts = {row["doc_id"]: row["text"] or "" for row in read_sample_rows()}
    rows = jobs.leaked_secrets(spark, sample_dir()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        known_spans = known_forms(texts[row.doc_id])
        formatted_spans = ",".join(":".join(map(str, span)) for span in known_spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in known_spans) for kind in KINDS[:3]
        )
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert re.sub(",random:[0-9:]+", "", row.spans) == formatted_spans
    assert sum("random" in row.spans for row in rows) >= 0.8 * sum(
        row.n_hex > 0 for row in rows
    )
