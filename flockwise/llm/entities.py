"""Detect PII and secrets in text using regular expressions and checksum validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
# A plain word followed by whitespace cannot start any entity kind. Skipping it avoids trying every pattern.
ORDINARY_WORD = r"\p{Lu}?+\p{Ll}*+[.,]?+\s(?![=:])"
CAPITALISED_WORD = r"(?:[OD]['’])?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
INITIALS = r"(?:\p{Lu}\. ?){0,3}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
HEXTET = "[0-9a-fA-F]{1,4}+"
SECRET_LABEL = "(?i:passw(?:or)?d|pwd|secret|token|(?:api|access)[_-]?key)"
# A colon is also ordinary punctuation, so it counts as an assignment only if the value is quoted or contains a digit.
ASSIGNMENT = r"""(?:=|:(?= ?(?:["']|[^\s"']{0,64}\d)))"""
# The text after BEGIN and END in the header and footer of a PEM private key.
PEM_BOUNDARY_SUFFIX = " [A-Z ]{0,12}PRIVATE KEY-----"
# International calling codes: one-digit codes, two-digit codes, and otherwise any three digits.
CALLING_CODE = r"\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Issuer prefixes (IINs) and card number lengths for each card network.
CARD_ISSUER = (
    r"^(?:4(?=\d{12}$|\d{15}$|\d{18}$)|(?:5[1-5]|2[2-7]|35)(?=\d{14}$)|3[47](?=\d{13}$)|3[068](?=\d{12}$)"
    r"|6011(?=\d{12})|6[245](?=\d{14}))"
)

# English, German, French and Spanish honorifics.
HONORIFICS = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
# Particles that may precede a family name.
SURNAME_PARTICLES = [
    "da",
    "de",
    "de la",
    "del",
    "di",
    "du",
    "van",
    "van den",
    "van der",
    "von",
    "von der",
]
# English street name suffixes.
STREET_SUFFIXES = "Avenue Boulevard Drive Lane Road Street".split()
# Common given names, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Anna Barbara Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane
        Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria Marie Mary Monika Nathalie Olivia
        Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andreas Antonio Carlos Charles Christopher Daniel David François George Hans Jacques James Javier John
        José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul Peter Philippe Pierre
        Rahul Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]


@dataclass(frozen=True)
class EntityKind:
    """An entity type. ``lead`` matches a prefix that need not be redacted, and ``body`` the sensitive value.

    If ``grouped`` is set, punctuation and spaces in the body are only formatting.
    """

    name: str
    body: str
    lead: str = ""
    grouped: bool = False

    @property
    def pattern(self) -> str:
        """The regex for a full mention."""
        return f"(?:{self.lead})(?:{self.body})"


# In priority order: if two kinds match at the same position, the first one takes precedence.
ENTITY_KINDS = (
    EntityKind(
        "secret",
        lead=rf"""{SECRET_LABEL}["']? ?{ASSIGNMENT} ?["']?""",
        body=r"""[^\s"']{5,}[\p{L}\p{N}]""",
    ),
    EntityKind(
        "email",
        body=r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    ),
    EntityKind(
        "access_key", lead="AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-", body="[A-Za-z0-9]{16,}"
    ),
    EntityKind("web_token", lead="eyJ", body=r"[\w-]{8,2048}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    EntityKind(
        "private_key",
        lead=f"-----BEGIN{PEM_BOUNDARY_SUFFIX}",
        body=rf"[A-Za-z0-9+/=\s]{{16,}}+-----END{PEM_BOUNDARY_SUFFIX}",
    ),
    EntityKind(
        "iban",
        body=rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{0,2}}\d)?{WORD_END}",
        grouped=True,
    ),
    EntityKind(
        "card",
        body=rf"\d{{4}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{5}}){WORD_END}",
        grouped=True,
    ),
    EntityKind(
        "ip_address", body=rf"(?=\d)(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
    ),
    EntityKind(
        "ipv6_address",
        body=rf"(?:{HEXTET}:){{2,7}}(?:(?::{HEXTET}){{1,5}}|(?:{HEXTET}:){{5}}{HEXTET}){WORD_END}",
    ),
    EntityKind(
        "mac_address", body=rf"(?:[0-9a-fA-F]{{2}}:){{5}}[0-9a-fA-F]{{2}}{WORD_END}"
    ),
    EntityKind(
        "street_address",
        body=rf"[1-9]\d{{0,4}}+ (?:{CAPITALISED_WORD} ){{1,3}}(?:{'|'.join(STREET_SUFFIXES)}){WORD_END}",
    ),
    EntityKind(
        "social_security_number", body=r"\d{3}-\d\d-\d{4}(?!-?\d)", grouped=True
    ),
    EntityKind(
        "phone",
        lead=r"\+1[ .-]?|",
        body=r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}(?!\d)",
        grouped=True,
    ),
    EntityKind(
        "phone",
        lead=f"{CALLING_CODE}[ .-]?",
        body=r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}(?!\d)",
        grouped=True,
    ),
)
ANY_ENTITY_PATTERN = (
    f"(?!{ORDINARY_WORD})(?:{'|'.join(kind.pattern for kind in ENTITY_KINDS)})"
)

GIVEN, TITLE, PARTICLE = (
    f"(?:{'|'.join(words)})"
    for words in (ALL_GIVEN_NAMES, HONORIFICS, SURNAME_PARTICLES)
)
NAME_WORD = f"(?!{TITLE}{WORD_END}){CAPITALISED_WORD}{WORD_END}"
FULL_NAME = (
    # Look ahead for a second capitalised word to avoid trying every given name at the start of each sentence.
    rf"(?=\p{{Lu}}\p{{L}}*+\.? (?:{PARTICLE} )?\p{{Lu}})"
    rf"(?:(?:{GIVEN}|{TITLE}\.?) ){{1,4}}{INITIALS}(?:{PARTICLE} )?{NAME_WORD}"
    rf"(?: {INITIALS}(?!{GIVEN} \p{{Lu}}){NAME_WORD})?"
)


def has_mentions(text: Column) -> Column:
    """Return whether ``mention_pattern`` would match, using one search that stops at the first match. False for null."""
    # Consuming the character before a word is much faster than a lookbehind at every position.
    return concat_ws("", lit(" "), text).rlike(
        rf"[^\p{{L}}\p{{N}}](?:{ANY_ENTITY_PATTERN}|{FULL_NAME})"
    )


def extract_names(text: Column) -> Column:
    """Extract the parts of each full name: known given names or titles followed by one or two capitalised words.

    A given name on its own is ignored, as it is often an ordinary word. Titles, initials and ``SURNAME_PARTICLES``
    are excluded. The result is sorted in descending order, so a compound name precedes its own first half.
    """
    full_names = regexp_extract_all(
        text, lit(rf"(?=\p{{Lu}}){WORD_START}{FULL_NAME}"), 0
    )
    name_parts = regexp_extract_all(
        array_join(full_names, " "), lit(CAPITALISED_WORD), 0
    )
    return sort_array(array_except(name_parts, lit(HONORIFICS)), asc=False)


def mention_pattern(names: Column) -> Column:
    """Build the regex that matches all mentions in a text, given the ``names`` extracted from it."""
    names_pattern = concat(
        lit(r"|(?=\p{Lu})(?:"), array_join(names, "|"), lit(f"){WORD_END}")
    )
    return concat_ws(
        "",
        lit(f"{WORD_START}(?:{ANY_ENTITY_PATTERN}"),
        when(size(names) > 0, names_pattern),
        lit(")"),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead``, ``body`` and normalized ``value``.

    ``kind`` is null for a card number or IBAN with an invalid checksum, or a card number with no known issuer.
    """

    def parse_as(kind: EntityKind) -> Column:
        lead, body = (
            regexp_extract(mention, rf"\A({kind.lead})({kind.body})\z", group)
            for group in (1, 2)
        )
        value = regexp_replace(body, "[^A-Z0-9]", "") if kind.grouped else body
        validated_kind = when(_has_valid_checksum(kind.name, value), kind.name)
        return when(
            mention.rlike(rf"\A{kind.pattern}\z"),
            _mention_struct(
                validated_kind,
                lead,
                body,
                lower(value) if kind.name == "email" else value,
            ),
        )

    name_kind = when(mention.isin(ALL_GIVEN_NAMES), GIVEN_NAME).otherwise(FAMILY_NAME)
    return coalesce(
        *map(parse_as, ENTITY_KINDS),
        _mention_struct(name_kind, lit(""), mention, mention),
    )


def luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to a partial card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return pmod(-total, lit(10)).cast("string")


def iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two mod-97 check digits of an IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _has_valid_checksum(kind: str, value: Column) -> Column:
    if kind == "card":
        return value.rlike(CARD_ISSUER) & value.endswith(
            luhn_check_digit(left(value, length(value) - 1))
        )
    if kind == "iban":
        return substring(value, 3, 2) == iban_check_digits(
            substring(value, 1, 2), substr(value, lit(5))
        )
    return lit(True)


def _mention_struct(kind: Column, lead: Column, body: Column, value: Column) -> Column:
    return struct(
        kind.alias("kind"), lead.alias("lead"), body.alias("body"), value.alias("value")
    )
