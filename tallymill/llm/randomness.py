"""Statistical randomness tests for tokens, implemented as Spark expressions.

Passing a test is weak evidence, since short words pass too. Each statistic is therefore compared
with two models: symbols sampled uniformly from the token's encoding, and natural text (words and
identifiers). A token must fit the first, and its ``evidence`` measures deviation from the second.
"""

from __future__ import annotations

import itertools
import string
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.documents import let

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# Each alphabet is ordered by symbol value. A token is assigned the first encoding that matches.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "lower": _LOWER,
    "upper": _UPPER,
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "letters": _UPPER + _LOWER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
    "mixed": _UPPER + _LOWER + _DIGITS + "+/-_",
}
_SYMBOLS = ENCODINGS["mixed"]
# Consecutive ASCII characters used to encode the numeric values of an alphabet's symbols.
_CODES = "".join(chr(ord("0") + value) for value in range(len(_SYMBOLS)))

# Character classes for the two runs tests, with the class transition rate of adjacent characters
# in natural text: an upper bound for case and a lower bound for vowels.
_CASE_CLASSES = (
    dict.fromkeys(_SYMBOLS, "0")
    | dict.fromkeys(_UPPER, "A")
    | dict.fromkeys(_LOWER, "a")
)
_VOWEL_CLASSES = dict.fromkeys(_SYMBOLS, "c") | dict.fromkeys("aeiouAEIOU", "v")
RUN_TESTS = {
    "case_runs": (_CASE_CLASSES, 0.33, 1),
    "vowel_runs": (_VOWEL_CLASSES, 0.55, -1),
}

# Lower bounds on the index of coincidence of natural text: an absolute value, and a multiple of
# the index under the uniform model.
TEXT_COINCIDENCE, TEXT_UNEVENNESS = 0.045, 1.6

# Chi-squared critical value for four degrees of freedom; 1 in 10,000 uniform tokens exceeds it.
MAX_FIT_STATISTIC = 23.51


def _change_rates(alphabet: str, classes: Mapping[str, str]) -> tuple[float, float]:
    """Return the class transition probability and its lag-1 covariance under the uniform model."""
    probs = [
        count / len(alphabet) for count in Counter(map(classes.get, alphabet)).values()
    ]
    pair_prob, triple_prob = (sum(prob**power for prob in probs) for power in (2, 3))
    return 1 - pair_prob, triple_prob - pair_prob**2


def _infer_encoding(token: Column) -> Column:
    def match_encoding(name: str, alphabet: str) -> Column:
        rates = (
            "named_struct('rate', {!r}D, 'covariance', {!r}D) AS {}".format(
                *_change_rates(alphabet, classes), test
            )
            for test, (classes, _, _) in RUN_TESTS.items()
        )
        fields = (
            f"'{name}' AS label, '{alphabet}' AS alphabet, {len(alphabet)}D AS symbols"
        )
        is_match = token.rlike(
            rf"^[{alphabet.replace('-', '')}{'-' * ('-' in alphabet)}]++\z"
        )
        return F.when(is_match, F.expr(f"struct({fields}, {', '.join(rates)})"))

    return F.coalesce(*itertools.starmap(match_encoding, ENCODINGS.items()))


def _count_occurrences(text: Column, substring: Column) -> Column:
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, substring))
    ) / F.octet_length(substring)


def _chi_squared(token: Column, n: Column, encoding: Column) -> Column:
    sum_of_squares = F.aggregate(
        F.split(encoding.alphabet, ""),
        F.lit(0.0),
        lambda acc, symbol: acc + _count_occurrences(token, symbol) ** 2,
    )
    return sum_of_squares * encoding.symbols / n - n


def _count_class_changes(token: Column, classes: Mapping[str, str]) -> Column:
    """Count character class transitions, i.e. the number of runs minus one."""
    transitions = [
        F.lit(a + b)
        for a, b in itertools.permutations(sorted(set(classes.values())), 2)
    ]
    class_labels = F.translate(token, "".join(classes), "".join(classes.values()))
    return let(
        class_labels,
        lambda text: reduce(
            add, (_count_occurrences(text, pair) for pair in transitions)
        ),
    )


def _serial_correlation(token: Column, n: Column, encoding: Column) -> Column:
    """Compute the lag-1 autocorrelation of symbol values, using the uniform mean and variance."""
    k = encoding.symbols

    def sum_lagged_products(code_bytes: Column, mean: Column) -> Column:
        def centred_value(pos: Column) -> Column:
            return F.ascii(F.substring(code_bytes, pos, 1).cast("string")) - mean

        positions = F.sequence(F.lit(2), n.cast("int"))
        zero = F.lit(0.0)
        return F.aggregate(
            positions,
            zero,
            lambda acc, pos: acc + centred_value(pos - 1) * centred_value(pos),
        )

    # Binary values can be indexed in constant time, whereas strings are scanned from the start.
    codes = F.call_function("translate", token, encoding.alphabet, F.lit(_CODES)).cast(
        "binary"
    )
    uniform_mean = ord(_CODES[0]) + (k - 1) / 2
    product_sum = let(
        codes,
        lambda code_bytes: let(
            uniform_mean, lambda mean: sum_lagged_products(code_bytes, mean)
        ),
    )
    return product_sum / (n - 1) / ((k * k - 1) / 12)


def _uniformity_score(chi_squared: Column, n: Column, k: Column) -> Column:
    """Convert chi-squared to a z-score, using its exact skewness for accuracy on short tokens."""
    stddev = F.sqrt(2 * (k - 1) * (n - 1) / n)
    return let(
        2 * (2 * n + k - 6) / n / stddev,
        lambda skew: (F.cbrt(1 + skew * (chi_squared - k + 1) / stddev / 2) - 1)
        * 6
        / skew
        + skew / 6,
    )


def _fit_statistic(stats: Column, n: Column, encoding: Column) -> Column:
    """Sum the squared z-scores of all tests under the uniform model."""

    def squared_runs_score(test: str) -> Column:
        rate = encoding[test].rate
        covariance = encoding[test].covariance
        variance = (n - 1) * rate * (1 - rate) + 2 * (n - 2) * covariance
        return F.nvl(
            F.try_divide((stats[test] - 1 - (n - 1) * rate) ** 2, variance), F.lit(0)
        )

    uniformity = _uniformity_score(stats.chi_squared, n, encoding.symbols) ** 2
    serial = stats.serial_correlation**2 * (n - 1)
    return reduce(add, map(squared_runs_score, RUN_TESTS), uniformity + serial)


def _stouffer_score(stats: Column, n: Column, encoding: Column) -> Column:
    """Combine the z-scores against natural text by Stouffer's method; higher means more random.

    Text is modelled as uniform over a smaller alphabet. A runs test is skipped if the encoding
    differs from text in the wrong direction, e.g. when it has no uppercase letters or digits.
    """
    effective_symbols = F.least(
        encoding.symbols / TEXT_UNEVENNESS, F.lit(1 / TEXT_COINCIDENCE)
    )
    rescaled = (stats.chi_squared + n) * effective_symbols / encoding.symbols - n
    total = -_uniformity_score(rescaled, n, effective_symbols)
    num_tests = F.lit(1)
    for test, (_, rate, direction) in RUN_TESTS.items():
        applies = ((encoding[test].rate - rate) * direction > 0).cast("int")
        z_score = (stats[test] - 1 - (n - 1) * rate) / F.sqrt(
            (n - 1) * (rate * (1 - rate))
        )
        total = total + applies * direction * z_score
        num_tests = num_tests + applies
    return total / F.sqrt(num_tests)


def run_randomness_tests(token: Column) -> Column:
    """Test a token of three or more ``ENCODINGS`` symbols; return null for any other input.

    Returns a struct with the inferred ``encoding``, ``length`` and ``statistics``: chi-squared over
    the alphabet, the run count for each of ``RUN_TESTS`` and the serial correlation. ``misfit`` is
    their combined goodness-of-fit statistic under the uniform model. ``evidence`` is a z-score
    against natural text that grows with length for uniformly random tokens; it is null if
    ``misfit`` exceeds ``MAX_FIT_STATISTIC``.
    """

    def build_result(
        stats: Column, fit_stat: Column, n: Column, encoding: Column
    ) -> Column:
        return F.struct(
            encoding.label.alias("encoding"),
            n.cast("int").alias("length"),
            stats.alias("statistics"),
            fit_stat.alias("misfit"),
            F.when(
                fit_stat <= MAX_FIT_STATISTIC, _stouffer_score(stats, n, encoding)
            ).alias("evidence"),
        )

    def run_tests(n: Column, encoding: Column) -> Column:
        statistics = F.struct(
            _chi_squared(token, n, encoding).alias("chi_squared"),
            *(
                (_count_class_changes(token, classes) + 1).alias(test)
                for test, (classes, *_) in RUN_TESTS.items()
            ),
            _serial_correlation(token, n, encoding).alias("serial_correlation"),
        )
        result = let(
            statistics,
            lambda stats: let(
                _fit_statistic(stats, n, encoding),
                lambda fit_stat: build_result(stats, fit_stat, n, encoding),
            ),
        )
        return F.when(encoding.isNotNull() & (n >= 3), result)

    n = F.octet_length(token).cast("double")
    return let(_infer_encoding(token), lambda encoding: run_tests(n, encoding))
