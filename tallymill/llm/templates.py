"""Normalise text to a template by lowercasing words and replacing values with typed placeholders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import let

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Unicode ranges of scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and
# Chinese characters. Each letter is a separate token.
UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{20000}-\x{323AF}"
)
_LETTER = rf"[a-z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPTS}]]]"
_NUMERIC_LITERAL = r"\p{N}++(?:[.,/]\p{N}++)*+"
# Matches a word, a number with its separators, a unit symbol, or one letter of an unspaced script.
_TOKEN = rf"{_LETTER}++|{_NUMERIC_LITERAL}|[%°\p{{Sc}}]|\p{{L}}\p{{M}}*+"

# English number words and common units of length, mass, volume, time, currency, etc.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNITS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent ° degree degrees mph kph watt watts volt volts joule joules""".split()
# Words treated as part of the adjacent value: titles, name particles and unit powers.
TITLES = "Mr Mrs Ms Dr Prof".split()
NAME_PARTICLES = "al bin da de del der di la le van von".split()
UNIT_POWERS = "square cubic".split()


def _one_of(words: list[str]) -> str:
    return f"(?:{'|'.join(word for word in words if word.isalpha())})(?!{_LETTER})"


# Multi-token values: Mary Jane, O'Brien, Dr. van Dyke; twenty-five, 3 million; km per hour.
_CAPITALISED = rf"\p{{Lu}}{_LETTER}*+"
_NAME_SEPARATOR = (
    rf"(?:['’-]|(?:(?<={'|'.join(TITLES)})\.)? (?:{_one_of(NAME_PARTICLES)} )*+)"
)
_MULTIWORD_NAME = f"{_CAPITALISED}(?:{_NAME_SEPARATOR}{_CAPITALISED})++"
_NUMBER_WORD = _one_of(NUMBER_WORDS)
_MULTIWORD_NUMBER = f"(?i:(?:{_NUMERIC_LITERAL}|{_NUMBER_WORD})(?:(?:(?<=hundred|thousand) and |[ -]){_NUMBER_WORD})++)"
_MULTIWORD_UNIT = (
    f"(?:{_one_of(UNIT_POWERS)} )?{_one_of(UNITS)}(?: per {_one_of(UNITS)})*+"
)
_VALUE_OR_TOKEN = (
    f"(?! )(?:{_MULTIWORD_NUMBER}|{_MULTIWORD_NAME}|{_MULTIWORD_UNIT}|{_TOKEN})"
)
_NAME_OR_TOKEN = f"{_MULTIWORD_NAME}|{_TOKEN}"
# Template fragments that indicate a possible multi-token number or unit.
_MULTIWORD_HINTS = (
    f"{NUMBER} {NUMBER}",
    f"{NUMBER} and {NUMBER}",
    f"{UNIT} per {UNIT}",
    *(f"{power} {UNIT}" for power in UNIT_POWERS),
)


def _canonicalise_token(token: Column, word: Column) -> Column:
    starts_with_digit = (word < ":") & (word >= "0")
    return (
        F.when(starts_with_digit, NUMBER)
        .when(
            word.isin(NUMBER_WORDS + UNITS),
            F.when(word.isin(UNITS), UNIT).otherwise(NUMBER),
        )
        .when(token != word, NAME)
        .otherwise(word)
    )


def _canonicalise_value(value: Column, words: Column) -> Column:
    """Canonicalise a value, using the first token to determine the type of a multi-token value."""
    first_word = F.substring_index(F.substring_index(words, " ", 1), "-", 1)
    return (
        F.when(first_word == words, _canonicalise_token(value, words))
        .when(first_word.isin(UNIT_POWERS) & (value == words), UNIT)
        .otherwise(_canonicalise_token(value, first_word))
    )


def _tokenise(pattern: str, canonicalise: Callable[[Column, Column], Column]) -> Column:
    def build_result(tokens: Column, words: Column) -> Column:
        template = F.zip_with(tokens, words, canonicalise)
        return F.struct(words.alias("words"), template.alias("template"))

    def normalise_tokens(tokens: Column) -> Column:
        lowercased = F.transform(tokens, lambda token: F.lower(token))
        return let(lowercased, lambda words: build_result(tokens, words))

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), normalise_tokens)


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: lowercased ``words`` and their ``template``.

    Any token with an uppercase letter is treated as a name, so no name list is needed. Punctuation
    and whitespace are dropped.

    Two capitalised words could be a single name or just part of a heading. A text that may contain
    multi-token values therefore gets a second row, with ``reading`` 1, in which each such value
    becomes a single placeholder.
    """

    def build_tokenisations(base: Column) -> Column:
        has_amount = let(
            F.array_join(base.template, " "),
            lambda template: F.exists(
                F.lit(list(_MULTIWORD_HINTS)), lambda hint: template.contains(hint)
            ),
        )
        has_name = F.col("text").rlike(
            rf"\p{{Lu}}(?<!{_LETTER}.){_LETTER}*+{_NAME_SEPARATOR}\p{{Lu}}"
        )
        # Matching every number word and unit at each token is slow, so only do it if a hint matches.
        return (
            F.when(
                has_amount,
                F.array(base, _tokenise(_VALUE_OR_TOKEN, _canonicalise_value)),
            )
            .when(
                has_name, F.array(base, _tokenise(_NAME_OR_TOKEN, _canonicalise_value))
            )
            .otherwise(F.array(base))
        )

    exploded = F.posexplode(
        let(_tokenise(_TOKEN, _canonicalise_token), build_tokenisations)
    ).alias("reading", "_arrays")
    return texts.select("*", exploded).select("*", "_arrays.*").drop("text", "_arrays")
