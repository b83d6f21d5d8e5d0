"""Keyed generation of surrogate values that preserve the original's type, format, script and grammatical gender."""

from __future__ import annotations

import hmac
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    shiftrightunsigned,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from flockwise.llm.entities import (
    CARD_ISSUER,
    FAMILY_NAME,
    GIVEN_NAMES,
    ENTITY_KINDS,
    iban_check_digits,
    luhn_check_digit,
)
from flockwise.llm.expressions import let

# Replacement alphabet for each lowercase character class. The first matching class takes precedence.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمنه",
    r"\p{IsHebrew}": "אבגדהזחלמנסקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजतदनपबमरलवसह",
    r"\p{IsHan}": "山川田中林森木本大小高原松竹石井",
    r"\p{IsHiragana}": "あかさたなはまやらわ",
    r"\p{IsKatakana}": "アカサタナハマヤラワ",
    r"\p{IsHangul}": "가나다라마바사아자하",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Suffixes of Slavic and Greek family names that indicate gender.
GENDERED_ENDING = "(?:[оеё]ва?|ина?|ск(?:ий|ая)|[oe]va|ová|[oe]v|sk[aiy]|ος|ης|ας|ου)$"
# Prefixes and suffixes that are excluded from per-character randomisation.
PREFIX_PATTERNS = {
    "card": CARD_ISSUER,
    "iban": "^.{4}",
    "phone": "^.",
    "social_security_number": "^.",
    "street_address": "^.",
}
SUFFIX_PATTERNS = {
    "card": ".$",
    "email": r"\.[^.]+$",
    "private_key": "-----END.*",
    "street_address": r" \S+$",
    FAMILY_NAME: f"(?<=..){GENDERED_ENDING}",
}
SEPARATOR_PATTERN = "[^A-Z0-9]"


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each given name to the next one of the same script and gender in a keyed cyclic permutation.

    This ensures that no name maps to itself and no two names share a surrogate.
    """
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def generate_lookalike(
    kind: Column, value: Column, seed: Column, extra_length: int = 0
) -> Column:
    """Generate a surrogate of this kind from ``seed``. ``extra_length`` extends it when its value space is exhausted."""
    prefix, suffix = (
        _switch_on_kind(
            kind,
            {
                name: regexp_extract(value, pattern, 0)
                for name, pattern in patterns.items()
            },
            lit(""),
        )
        for patterns in (PREFIX_PATTERNS, SUFFIX_PATTERNS)
    )

    def generate(prefix: Column, suffix: Column, seed: Column) -> Column:
        middle = substring(
            value, length(prefix) + 1, length(value) - length(prefix) - length(suffix)
        )
        return let(
            _randomise_characters(middle, seed, extra_length),
            lambda randomised: _assemble_value(kind, prefix, randomised, suffix, seed),
        )

    return let([prefix, suffix, seed], generate)


def apply_original_format(kind: Column, original: Column, value: Column) -> Column:
    """Format ``value`` like ``original``, copying its separator positions or, for emails, its all-uppercase form."""

    def fill_character(character: Column, index: Column) -> Column:
        value_position = length(
            regexp_replace(left(original, index + 1), SEPARATOR_PATTERN, "")
        )
        return when(character.rlike(SEPARATOR_PATTERN), character).otherwise(
            substring(value, value_position, 1)
        )

    remainder = substr(
        value, length(regexp_replace(original, SEPARATOR_PATTERN, "")) + 1
    )
    grouped = concat(
        array_join(transform(split(original, ""), fill_character), ""), remainder
    )
    formatted_by_kind = {
        entity_kind.name: grouped for entity_kind in ENTITY_KINDS if entity_kind.grouped
    }
    return _switch_on_kind(
        kind,
        {**formatted_by_kind, "email": when(original == upper(original), upper(value))},
        value,
    )


def _assemble_value(
    kind: Column, prefix: Column, randomised: Column, suffix: Column, seed: Column
) -> Column:
    """Assemble a surrogate. Most kinds keep their prefix and suffix, but numeric kinds must satisfy validity rules."""

    def with_leading_digit(digits: str) -> Column:
        return concat(
            when(prefix == "0", prefix).otherwise(
                _pick_character(lit(digits), seed, lit(-1))
            ),
            randomised,
            suffix,
        )

    country_code = substring(prefix, 1, 2)
    octets = [
        1 + _seeded_hash(seed, lit(position)) % max_octet
        for position, max_octet in enumerate((223, 254, 254, 254))
    ]
    values_by_kind = {
        "card": concat(
            prefix, randomised, luhn_check_digit(concat(prefix, randomised))
        ),
        "iban": concat(
            country_code, iban_check_digits(country_code, randomised), randomised
        ),
        "ip_address": concat_ws(".", *[octet.cast("string") for octet in octets]),
        "social_security_number": with_leading_digit("1234578"),
        "phone": with_leading_digit("23456789"),
        "street_address": with_leading_digit("123456789"),
    }
    return _switch_on_kind(kind, values_by_kind, concat(prefix, randomised, suffix))


def _randomise_characters(text: Column, seed: Column, extra_length: int) -> Column:
    """Replace each letter and digit with one of the same class and case. Hexadecimal strings stay hexadecimal."""

    def replace_characters(characters: Column, is_hexadecimal: Column) -> Column:
        def replace_character(character: Column, position: Column) -> Column:
            lower_char = lower(character)
            alphabets = [
                when(lower_char.rlike(pattern), letters)
                for pattern, letters in ALPHABETS.items()
            ]
            alphabet = coalesce(
                when(is_hexadecimal & lower_char.rlike("[a-f]"), "abcdef"),
                *alphabets,
                character,
            )
            replacement = let(
                alphabet, lambda letters: _pick_character(letters, seed, position)
            )
            return let(
                replacement,
                lambda letter: when(lower_char == character, letter).otherwise(
                    upper(letter)
                ),
            )

        return array_join(transform(characters, replace_character), "")

    padded_text = concat(text, repeat(right(text, lit(1)), extra_length))
    return let(
        [
            regexp_extract_all(padded_text, lit("(?s)."), 0),
            text.rlike(r"(?i)^(?=.*\d)[0-9a-f:]+$"),
        ],
        replace_characters,
    )


def _switch_on_kind(
    kind: Column, cases: Mapping[str, Column], default: Column
) -> Column:
    return coalesce(
        *[when(kind == name, result) for name, result in cases.items()], default
    )


def _pick_character(alphabet: Column, seed: Column, position: Column) -> Column:
    return substring(
        alphabet, (_seeded_hash(seed, position) % length(alphabet) + 1).cast("int"), 1
    )


def _seeded_hash(seed: Column, position: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, position), 1)
