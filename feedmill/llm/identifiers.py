"""PII detection rules: seed regexes, match validation and context pattern extraction.

The regexes use possessive quantifiers and only match from the start of a run of their characters,
so long runs take linear time and cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
CANDIDATE = "candidate"

_MAILBOX = r"[A-Za-z0-9._%+-]"
_AT, _DOT = r"[\[(]at[\])]", r"[\[(]dot[\])]"
_OBFUSCATED_EMAIL = (
    rf"{_MAILBOX}++ ?{_AT} ?[A-Za-z0-9.-]++(?: ?{_DOT} ?[A-Za-z0-9-]++)*+"
)
_GROUP = r"[A-Za-z._%+(-]*+[0-9@][A-Za-z0-9._%+@/:()-]*+"
_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def searches() -> dict[str, tuple[str, str]]:
    """Return a cheap prefilter regex and the full regex for each identifier kind and for unclassified candidates."""
    return {
        "email": (
            "@",
            rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ),
        "ip": (r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        "card": ("[0-9]", r"[0-9](?:[ -]?[0-9]){12,}+"),
        "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
        CANDIDATE: (
            f"[0-9@]|{_AT}",
            rf"(?<![A-Za-z0-9._%+(-])(?:{_OBFUSCATED_EMAIL}|{_GROUP}(?: {_GROUP})*+)",
        ),
    }


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda total, value: total + value) % 10
        == 0
    )


def is_valid(kind: Column, value: Column) -> Column:
    """Validate a seed match: IPs need octets <= 255, cards 13-19 Luhn-valid digits, and phones 9-15 digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(kind == "email")
    )


def is_plausible(kind: Column, value: Column) -> Column:
    """Check that a candidate loosely fits the format of ``kind``, to limit semantic drift in context patterns."""
    return (
        F.when(kind == "email", value.rlike(f".(@|{_AT})."))
        .when(kind == "ip", value.rlike(r"^(?=.*[.:].*[.:])[0-9A-Fa-f.:]{7,45}$"))
        .when(kind == "card", value.rlike(r"^(?:[A-Z]{2})?(?:[0-9Xx][ ./-]?){12,32}$"))
        .otherwise(value.rlike(r"^[+(]{0,2}(?:[0-9][ ()./-]{0,3}){7,15}$"))
    )


def context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's context patterns: one word before, two before, two after, and one on each side."""
    before, after = (
        F.regexp_replace(F.lower(side), r"\s+", " ") for side in (before, after)
    )
    left_unigram, left_bigram = (
        F.regexp_extract(before, regex, 0) for regex in (r"\S+ ?$", r"\S+ \S+ ?$")
    )
    right_unigram, right_bigram = (
        F.regexp_extract(after, regex, 0) for regex in (r"^ ?\S+", r"^ ?\S+ \S+")
    )
    slot = F.lit("\t")
    patterns = [
        (left_unigram, slot),
        (left_bigram, slot),
        (slot, right_bigram),
        (left_unigram, slot, right_unigram),
    ]
    return F.array_compact(
        F.array(
            *[
                F.concat(*[F.nullif(part, F.lit("")) for part in parts])
                for parts in patterns
            ]
        )
    )
