"""Patterns, validators and context words for each kind of PII."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from dataclasses import dataclass

# Spanish DNI check letters, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


@dataclass(frozen=True)
class Kind:
    """Detection rules for one kind of PII.

    ``pattern`` finds candidate spans and ``confirms`` validates their text. A valid span starts at
    ``score``, which ``supporting`` context words raise and ``opposing`` ones lower. Spans of a
    ``certain`` kind are reported regardless of score. ``clue`` is a simple RE2 prefilter that must
    match any text containing such a span; texts that do not match it are skipped.
    """

    name: str
    pattern: str
    clue: str
    confirms: Callable[[str], bool]
    score: float
    supporting: str
    opposing: str = "invoice|order|receipt|serial|isbn|sku|tracking"
    certain: bool = False


def extract_digits(text: str) -> str:
    """Remove all non-digit characters."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(text: str) -> bool:
    """Return whether the digits pass the Luhn (mod 10) checksum."""
    digits = [int(digit) for digit in reversed(extract_digits(text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_card(text: str) -> bool:
    """Validate a payment card number: 14 to 19 digits with a valid Luhn checksum."""
    return 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text)


def is_iban(text: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_ipv4(text: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Check for a well-formed IPv6 address with at least three explicit groups."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_phone(text: str) -> bool:
    """Check for a full-length phone number of 10 to 15 digits."""
    return 10 <= len(extract_digits(text)) <= 15


def is_ssn(text: str) -> bool:
    """Check that a US Social Security number is within the issued ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_nhs_number(text: str) -> bool:
    """Validate the weighted mod-11 checksum of a UK NHS number."""
    return (
        sum(int(digit) * (10 - i) for i, digit in enumerate(extract_digits(text))) % 11
        == 0
    )


def is_dni(text: str) -> bool:
    """Validate the check letter of a Spanish national ID (DNI)."""
    return _DNI_LETTERS[int(text[:8]) % 23] == text[-1]


def is_nir(text: str) -> bool:
    """Validate the mod-97 check digits of a French social security number (NIR)."""
    digits = extract_digits(text)
    return 97 - int(digits[:13]) % 97 == int(digits[13:])


def _with_alnum_boundaries(pattern: str) -> str:
    return rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


_CARD_WORDS = "card|visa|mastercard|amex|credit|debit|cvv|carte|kreditkarte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono"
_ADDRESS_WORDS = "ip|ipv6|address|host|client|login|adresse|dirección"

# (*SKIP) prevents retrying a failed match at later offsets in the same run of characters, where it
# would fail again. Without it, long runs take quadratic time.
STANDARD_KINDS = (
    Kind(
        "email",
        pattern=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        confirms=bool,
        score=0.8,
        supporting="email|mail|contact|write|courriel|correo",
        opposing="example|placeholder|noreply",
        certain=True,
    ),
    Kind(
        "ip",
        pattern=r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        clue=r"\.[0-9]+\.[0-9]+\.[0-9]",
        confirms=is_ipv4,
        score=0.6,
        supporting=_ADDRESS_WORDS,
        opposing="version|release|build|section",
        certain=True,
    ),
    Kind(
        "card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        clue="([0-9][ -]?){14}",
        confirms=is_card,
        score=0.7,
        supporting=_CARD_WORDS,
        certain=True,
    ),
    Kind(
        "phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        confirms=is_phone,
        score=0.7,
        supporting=_PHONE_WORDS,
        certain=True,
    ),
    Kind(
        "iban",
        pattern=_with_alnum_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
        ),
        clue="[A-Z]{2}[0-9]{2}",
        confirms=is_iban,
        score=0.85,
        supporting="iban|account|bank|transfer|compte|konto|cuenta",
    ),
    # The next two kinds match card and phone numbers that are adjacent to other digits.
    Kind(
        "pan",
        pattern=_with_alnum_boundaries(
            r"[3-6][0-9]{14,15}|[3-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        ),
        clue="([0-9][ -]?){14}",
        confirms=is_card,
        score=0.6,
        supporting=_CARD_WORDS,
    ),
    Kind(
        "nanp",
        pattern=_with_alnum_boundaries(
            r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}"
        ),
        clue=r"\([0-9]{3}\)",
        confirms=is_phone,
        score=0.6,
        supporting=_PHONE_WORDS,
    ),
    Kind(
        "ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        clue=":[0-9A-Fa-f]{0,4}:",
        confirms=is_ipv6,
        score=0.6,
        supporting=_ADDRESS_WORDS,
    ),
    Kind(
        "dni",
        pattern=_with_alnum_boundaries("[0-9]{8}-?[A-Z]"),
        clue="[0-9]{3}",
        confirms=is_dni,
        score=0.55,
        supporting="dni|nif|documento|identidad",
    ),
    # The remaining kinds are prone to false positives, so they require a supporting context word.
    Kind(
        "nir",
        pattern=_with_alnum_boundaries(
            "[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}"
        ),
        clue="([0-9][ -]?){14}",
        confirms=is_nir,
        score=0.45,
        supporting="nir|insee|sécurité|sociale",
    ),
    Kind(
        "ssn",
        pattern=_with_alnum_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        clue="[0-9]{3}",
        confirms=is_ssn,
        score=0.4,
        supporting="ssn|social|security|taxpayer",
    ),
    Kind(
        "nhs",
        pattern=_with_alnum_boundaries("[0-9]{3} ?[0-9]{3} ?[0-9]{4}"),
        clue="[0-9]{3}",
        confirms=is_nhs_number,
        score=0.3,
        supporting="nhs|patient",
    ),
    Kind(
        "sin",
        pattern=_with_alnum_boundaries("[0-9]{3}[ -][0-9]{3}[ -][0-9]{3}"),
        clue="[0-9]{3}",
        confirms=passes_luhn,
        score=0.3,
        supporting="sin|insurance|assurance",
    ),
    Kind(
        "tel",
        pattern=_with_alnum_boundaries("[0-9]{2,5}(?:[ ./-]?[0-9]){6,11}"),
        clue="[0-9]{2}",
        confirms=is_phone,
        score=0.3,
        supporting=_PHONE_WORDS,
    ),
)
