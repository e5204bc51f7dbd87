"""Detect credentials in text using known patterns and statistical randomness tests.

Texts are read twice and never shuffled. The first pass fits detection thresholds on all tokens in
the corpus; the second is a simple projection and also supports streaming DataFrames.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import let, text_or_empty
from tallymill.llm.randomness import ENCODINGS, run_randomness_tests
from tallymill.llm.spans import find_spans, empty_spans, replace_spans
from tallymill.operators.columns import (
    column_named,
    with_column_no_pushdown,
    alias_exprs,
)

RANDOM = "random"
KINDS = ("assign", "access", "hex", RANDOM)
MASK = "[SECRET]"

# Known patterns: assignments to credential-like names, cloud access key IDs and long hex strings.
_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_ASSIGNMENT = _ASSIGNMENT_PREFIX + r"[A-Za-z0-9+/_.=-]++"
_ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
_HEX_STRING = r"[0-9a-f]{24,}+"
_MIN_VALUE_LENGTH = 6

# Candidate tokens are maximal runs of 20 or more symbols, excluding padding and digit-only runs.
_SYMBOL = "[A-Za-z0-9+/_-]"
TOKEN = rf"(?<!{_SYMBOL})(?![0-9]++(?!{_SYMBOL})){_SYMBOL}{{20,}}+"
# Words or a path attached to a key distort the token's statistics, so segments are also tested.
SEGMENT = r"(?<![A-Za-z0-9])(?![0-9]++(?![A-Za-z]))[A-Za-z0-9]{20,}+"

# The last line of wrapped base64 (e.g. a private key) can be too short to test. Attach it to the
# preceding full line if it is padded or ends the block. Inside JSON, line breaks are escaped.
_BASE64 = "[A-Za-z0-9+/]"
_BREAK = r"(?:\r?\n\h*+|(?:\\r)?\\n)"
_BASE64_ENDING = (
    rf"(?:{_BASE64}{{2}}==|{_BASE64}{{3}}=)(?![^\s\\\x22'])|(?={_BREAK}-----END)"
)
_BASE64_LAST_LINE = (
    rf"(?={_BREAK}{_BASE64})(?<=(?:^|[\s\\]){_BASE64}{{60,77}})"
    rf"{_BREAK}(?:{_BASE64}{{4}}){{0,4}}+(?:{_BASE64_ENDING})"
)

# Prefilter: every secret except an assignment needs a run of 20 symbols. The regex skips to the
# last separator in each 20-character window, so it checks only a few of the text's characters.
_HAS_LONG_RUN = rf"(?s)^(?:.{{0,19}}[^{re.escape(ENCODINGS['mixed'])}])*+.{{20}}"

# Evidence is rounded down to steps of 1/16 to keep the histogram small for any number of tokens.
LEVELS_PER_UNIT = 16
_MAX_LEVEL = 10 * LEVELS_PER_UNIT

Thresholds = Mapping[str, int]


def _score_token(token: Column) -> Column:
    """Return the token's ``stratum`` (e.g. ``base64/32`` for 32 to 63 symbols) and ``level``."""

    def build_score(result: Column) -> Column:
        length_bucket = F.pow(F.lit(2), F.length(F.bin(result["length"])) - 1).cast(
            "bigint"
        )
        level = F.least(
            F.greatest(F.floor(result.evidence * LEVELS_PER_UNIT), F.lit(0)),
            F.lit(_MAX_LEVEL),
        )
        stratum = F.concat_ws("/", result.encoding, length_bucket)
        return F.struct(stratum.alias("stratum"), level.alias("level"))

    return let(run_randomness_tests(token), build_score)


def _score_distinct_tokens(tokens: DataFrame) -> DataFrame:
    """Score each distinct ``token``, plus the segments of tokens below the maximum level."""
    scored = with_column_no_pushdown(
        tokens.distinct(), "grade", _score_token(F.col("token"))
    )
    scored = with_column_no_pushdown(scored, "digest", F.xxhash64("token"))
    segments = F.array_remove(
        F.regexp_extract_all("token", F.lit(SEGMENT), 0), F.col("token")
    )
    candidates = F.when(F.col("grade.level") < _MAX_LEVEL, segments).otherwise(
        F.array()
    )
    # A null segment represents the token itself; only its hash and score are passed downstream.
    segment_col = F.explode(
        F.array_append(candidates, F.lit(None).cast("string"))
    ).alias("segment")
    exploded = scored.select("digest", "grade", segment_col)
    deduplicated = exploded.groupBy(
        F.expr("nvl2(segment, xxhash64(segment), digest)")
    ).agg(
        *alias_exprs(
            grade="max(if(segment IS NULL, grade, NULL))", segment="max(segment)"
        )
    )
    return deduplicated.select(
        F.inline(F.array(F.coalesce("grade", _score_token(F.col("segment")))))
    )


def _benjamini_hochberg_threshold(
    histogram: Counter, false_discovery_rate: float
) -> int | None:
    """Return the lowest level that meets the false discovery rate (Benjamini-Hochberg), if any."""
    num_tokens = histogram.total()
    discoveries = 0
    threshold = None
    for level in range(_MAX_LEVEL, 0, -1):
        discoveries += histogram[level]
        expected_false_positives = (
            num_tokens * math.erfc(level / LEVELS_PER_UNIT / math.sqrt(2)) / 2
        )
        if expected_false_positives <= false_discovery_rate * discoveries:
            threshold = level
    return threshold


def fit_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.001, text_column: str = "text"
) -> Thresholds:
    """Fit the minimum evidence level for a secret in each stratum, omitting strata without one.

    The false discovery rate is controlled per encoding and power-of-two length bucket, so that
    large numbers of long words neither mask real keys nor get flagged because of them. Tokens are
    deduplicated, so duplicate documents cannot shift a threshold. Distinct segments count too,
    except those of tokens at the maximum level. Such tokens are flagged at any threshold, so their
    segments never need testing, and the segments of one large blob would lower the thresholds for
    all other tokens. Collects one count per stratum and level: under 60,000 rows for any corpus.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("the false-discovery rate must lie between 0 and 1")
    text = text_or_empty(text_column)
    tokens = F.when(
        text.rlike(_HAS_LONG_RUN), F.regexp_extract_all(text, F.lit(TOKEN), 0)
    )
    scores = _score_distinct_tokens(docs.select(F.explode(tokens).alias("token")))
    histograms = defaultdict(Counter)
    for stratum, level, count in scores.groupBy("stratum", "level").count().collect():
        histograms[stratum][level] = count
    levels = {
        name: _benjamini_hochberg_threshold(counts, false_discovery_rate)
        for name, counts in histograms.items()
    }
    return {stratum: level for stratum, level in sorted(levels.items()) if level}


def _find_random_spans(text: Column, thresholds: Thresholds) -> Column:
    """Find the spans of random tokens, and of random segments within the remaining tokens."""
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)).cast("array<string>"),
        F.lit(list(thresholds.values())).cast("array<int>"),
    )

    def is_random(token: Column) -> Column:
        return let(
            _score_token(token),
            lambda score: score.level >= F.try_element_at(threshold_map, score.stratum),
        )

    def scan_token(token: Column) -> Column:
        def mask_if_random(segment: Column) -> Column:
            return F.when((segment != token.value) & is_random(segment), MASK)

        def to_absolute_offsets(span: Column) -> Column:
            shifted = span.withField("start", span.start + token.start)
            return shifted.withField("end", span.end + token.start)

        symbol_run = F.regexp_extract(token.value, f"^{_SYMBOL}++", 0)
        segments = F.transform(
            find_spans(symbol_run, RANDOM, SEGMENT, mask_if_random), to_absolute_offsets
        )
        return F.when(let(symbol_run, is_random), F.array(token)).otherwise(segments)

    tokens = find_spans(
        text, RANDOM, f"{TOKEN}(?:{_BASE64_LAST_LINE})?", lambda _: F.lit(MASK)
    )
    return F.flatten(F.transform(tokens, scan_token))


def secret_spans(text: Column, thresholds: Thresholds) -> Column:
    """Return the secret spans in a non-null text, sorted by start offset, then ``KINDS`` order."""

    def mask_value(assignment: Column) -> Column:
        prefix = F.regexp_extract(assignment, f"^{_ASSIGNMENT_PREFIX}", 0)
        meets_min_length = F.length(assignment) - F.length(prefix) >= _MIN_VALUE_LENGTH
        return F.when(meets_min_length, F.concat(prefix, F.lit(MASK)))

    assignment_spans = find_spans(text, "assign", _ASSIGNMENT, mask_value)
    token_spans = F.concat(
        find_spans(text, "access", _ACCESS_KEY, lambda _: F.lit(MASK)),
        find_spans(text, "hex", _HEX_STRING, lambda _: F.lit(MASK)),
        _find_random_spans(text, thresholds),
    )
    spans = F.concat(
        assignment_spans,
        F.when(text.rlike(_HAS_LONG_RUN), token_spans).otherwise(empty_spans()),
    )

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), span.kind)
        return F.struct(span.start, rank, span.dropFields("value").alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key)).span


def scan_secrets(
    docs: DataFrame, thresholds: Thresholds | None = None, text_column: str = "text"
) -> DataFrame:
    """Add a ``secret_spans`` column and a ``redacted_text`` column with those spans masked.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``replacement``.
    Known patterns are always reported, as the leftmost non-overlapping matches of each kind. An
    assignment's span includes the name, but only the value is masked. A ``random`` span covers a
    token whose evidence from :func:`randomness.run_randomness_tests` meets ``thresholds``, or
    failing that a segment that does, such as a key in a URL path. The short last line of a wrapped
    key is included in the previous line's span. By default, thresholds are fitted on ``docs``.
    Spans of different kinds may overlap, in which case they are masked together.

    Null and empty texts have no spans and are unchanged. Texts and tokens are never truncated.
    Duplicate rows and tied tokens get the same result, no ID column is required, other columns pass
    through, and empty input produces empty output.
    """
    thresholds = (
        fit_thresholds(docs, text_column=text_column)
        if thresholds is None
        else thresholds
    )
    scanned = with_column_no_pushdown(
        docs, "secret_spans", secret_spans(text_or_empty(text_column), thresholds)
    )
    redacted = replace_spans(column_named(text_column), F.col("secret_spans"))
    return scanned.withColumn("redacted_text", redacted)
