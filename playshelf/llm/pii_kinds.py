"""PII recognizers: patterns, validators and context words."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from playshelf.llm.arrays import let


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rules for one kind of PII.

    `pattern` finds candidate spans. It runs only on texts containing one of the strings in `needs`,
    so every match must contain one. Matches that pass the `confirm` validator get the base `score`.
    Nearby words starting with one of `for_words` raise the score, and those starting with one of
    `against_words` lower it. If `always` is set, validated matches are reported regardless of score.
    """

    name: str
    pattern: str
    needs: Sequence[str]
    score: float
    confirm: Callable[[Column], Column] | None = None
    for_words: Sequence[str] = ()
    against_words: Sequence[str] = ()
    always: bool = False


def passes_luhn(number: Column, min_digits: int, max_digits: int) -> Column:
    """Check that a string has `min_digits` to `max_digits` digits and a valid Luhn checksum."""

    def validate(digit_string: Column) -> Column:
        def add_digit(total: Column, pos_from_end: Column) -> Column:
            digit = F.ascii(F.substring(digit_string, -pos_from_end, 1)) - ord("0")
            return total + F.when(pos_from_end % 2 == 1, digit).when(
                digit < 5, 2 * digit
            ).otherwise(2 * digit - 9)

        total = F.aggregate(
            F.sequence(F.lit(1), F.length(digit_string)), F.lit(0), add_digit
        )
        return F.when(
            F.length(digit_string).between(min_digits, max_digits), total % 10 == 0
        ).otherwise(False)

    return let(_extract_digits(number), validate)


def passes_mod_97(account: Column) -> Column:
    """Check that an IBAN has valid mod-97 check digits. Letters A to Z map to 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(....)(.*)", "$2$1")
    return (F.length(rotated) >= 15) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.cast("double") <= 255)


def _has_phone_length(number: Column) -> Column:
    return F.length(_extract_digits(number)).between(8, 15)


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = ("phone", "tel", "tél", "call", "mobile", "móvil", "fax")
_NEGATIVE_CONTEXT_WORDS = ("order", "invoice", "tracking", "serial", "isbn")

# Possessive quantifiers and lookbehinds don't change the matches; they avoid quadratic time and deep stacks on long runs.
BASE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        score=0.85,
        for_words=("mail", "email", "contact", "courriel", "correo"),
        always=True,
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=digits,
        score=0.6,
        confirm=_has_valid_octets,
        for_words=("ip", "host", "server", "address"),
        against_words=("version", "release", "section"),
        always=True,
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs=digits,
        score=0.7,
        confirm=lambda match: passes_luhn(match, 16, 19),
        for_words=_CARD_CONTEXT_WORDS,
        against_words=_NEGATIVE_CONTEXT_WORDS,
        always=True,
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        score=0.65,
        confirm=_has_phone_length,
        for_words=_PHONE_CONTEXT_WORDS,
        always=True,
    ),
)

EXTRA_RECOGNIZERS = (
    PiiRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs=digits,
        score=0.85,
        confirm=passes_mod_97,
        for_words=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # Card numbers in standard groupings, including shorter ones and those adjacent to other numbers.
    PiiRecognizer(
        "bankcard",
        r"\b(?:[2-6][0-9]{14,18}"
        r"|[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|3[0-9]{3}([ -])[0-9]{6}\2[0-9]{4,5})\b",
        needs=digits,
        score=0.55,
        confirm=lambda match: passes_luhn(match, 14, 19),
        for_words=_CARD_CONTEXT_WORDS,
        against_words=_NEGATIVE_CONTEXT_WORDS,
    ),
    # North American phone numbers, identified by their parentheses or dashes.
    PiiRecognizer(
        "telephone",
        r"(?<![\w+])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b",
        needs=digits,
        score=0.55,
        for_words=_PHONE_CONTEXT_WORDS,
        against_words=_NEGATIVE_CONTEXT_WORDS,
    ),
    # Phone numbers with a trunk prefix are prone to false positives, so they require a context word.
    PiiRecognizer(
        "dialled",
        r"\b0[0-9](?:[ ./-]?[0-9])++",
        digits,
        0.3,
        _has_phone_length,
        _PHONE_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "ssn",
        r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        needs=digits,
        score=0.3,
        for_words=("ssn", "social security"),
    ),
    PiiRecognizer(
        "key",
        r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b",
        ("AKIA", "ghp_"),
        0.85,
        for_words=("key", "token"),
    ),
    # Any assigned value with both letters and digits is a candidate; context determines whether it is reported.
    PiiRecognizer(
        "secret",
        r"""(?<=[=:] ?["']?)[A-Za-z0-9_][A-Za-z0-9_+/!#$%*-]{7,}+""",
        needs="=:",
        score=0.2,
        confirm=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        for_words=(
            "password",
            "passwd",
            "passwort",
            "secret",
            "token",
            "api_key",
            "apikey",
        ),
    ),
)
