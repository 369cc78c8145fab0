"""Detection patterns, validation and format-preserving pseudonymisation for personal data (PII).

Each pseudonymiser takes the matched text and returns a valid pseudonym in the same format, or None for invalid input.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from rosterflow.llm.feistel import Feistel

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {name[:3].lower(): number for number, name in enumerate(_MONTHS, 1)}
_MONTH = rf"(?ai:{'|'.join(_MONTHS)}|(?:sept|{'|'.join(_MONTH_NUMBERS)})\.?)"
_DATE_FIELD = re.compile(r"([0-9]+)(st|nd|rd|th)?|[A-Za-z]{3,}")
_DAY_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# A pseudonymised date stays in the same year range as the original.
_DATE_RANGES = [
    range(*bounds)
    for bounds in pairwise(
        date(year, 1, 1).toordinal() for year in (1000, 1700, 1900, 2100)
    )
]
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEXTETS_BY_DIGITS = [
    range(*bounds) for bounds in pairwise((0, 1, 0x10, 0x100, 0x1000, 0x10000))
]
_SIGNIFICANT_HEX_DIGITS = re.compile("[1-9a-fA-F][0-9a-fA-F]*")
_NATIONAL_DIGITS = 10


def _extract_digits(written: str) -> str:
    return re.sub(r"[^0-9]", "", written)


def _replace_digits(written: str, digits: Iterable[str]) -> str:
    replacements = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(replacements), written)


def _permute_digits(digits: str, cipher: Feistel, tweak: str) -> str:
    return "".join(cipher.symbols(digits, [string.digits] * len(digits), tweak))


def _luhn_digit(digits: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _pseudonymise_card(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    digits = _extract_digits(written)
    if digits[-1] != _luhn_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_digits(digits[1:-1], cipher, "card")
    return _replace_digits(written, payload + _luhn_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account.replace(' ', '') + country + '00')) % 97:02}"


def _pseudonymise_iban(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and any letters and recomputing the check digits."""
    country = written[:2]
    check_digits = written[2:4]
    account = written[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _replace_digits(
        account, _permute_digits(_extract_digits(account), cipher, f"iban {country}")
    )
    return country + _iban_check_digits(country, account) + account


def _is_valid_ssn(number: int) -> bool:
    area = number // 10**6
    group = number // 10**4 % 100
    serial = number % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _pseudonymise_ssn(written: str, cipher: Feistel) -> str | None:
    number = int(_extract_digits(written))
    if not _is_valid_ssn(number):
        return None
    return _replace_digits(
        written, f"{cipher.number(number, 10**9, 'ssn', _is_valid_ssn):09}"
    )


def _pseudonymise_phone(written: str, cipher: Feistel) -> str | None:
    """Permute the last ten digits, so a number gets the same pseudonym with or without its country code."""
    digits = _extract_digits(written)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - _NATIONAL_DIGITS, written.startswith("+"))
    return _replace_digits(
        written,
        digits[:prefix_len] + _permute_digits(digits[prefix_len:], cipher, "phone"),
    )


def _pseudonymise_ipv4(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    parts = written.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS_BY_DIGITS[len(part)] for part in parts]
    if not all(
        octet in alphabet for octet, alphabet in zip(octets, alphabets, strict=True)
    ):
        return None
    return ".".join(map(str, cipher.symbols(octets, alphabets, "ip")))


def _pseudonymise_ipv6(written: str, cipher: Feistel) -> str | None:
    """Pseudonymise an IPv6 address, preserving the first hextet (the address type). Other hextets keep their number of
    significant digits, so zeros are unchanged and compressed and expanded forms get the same pseudonym.
    """
    try:
        ipaddress.IPv6Address(written)
    except ValueError:
        return None
    prefix, rest = written.split(":", 1)
    hextets = [int(hextet, 16) for hextet in _SIGNIFICANT_HEX_DIGITS.findall(rest)]
    replacements = iter(
        cipher.symbols(
            hextets,
            [_find_containing_range(hextet, _HEXTETS_BY_DIGITS) for hextet in hextets],
            "ipv6",
        )
    )
    permuted = _SIGNIFICANT_HEX_DIGITS.sub(
        lambda _: format(next(replacements), "X" if written.isupper() else "x"), rest
    )
    return f"{prefix}:{permuted}" if hextets else None


def _find_containing_range(value: int, ranges: Iterable[range]) -> range:
    return next(candidate for candidate in ranges if value in candidate)


def _make_date_pseudonymiser(order: str) -> Callable[[str, Feistel], str | None]:
    """Build a pseudonymiser for the given year/month/day order. A date gets the same pseudonym in every format."""

    def pseudonymise_date(written: str, cipher: Feistel) -> str | None:
        numbers = (
            int(field[1] or _MONTH_NUMBERS[field[0][:3].lower()])
            for field in _DATE_FIELD.finditer(written)
        )
        try:
            ordinal = date(
                *map(dict(zip(order, numbers, strict=True)).get, "ymd")
            ).toordinal()
        except ValueError:
            return None
        new_date = date.fromordinal(
            *cipher.symbols(
                [ordinal], [_find_containing_range(ordinal, _DATE_RANGES)], "date"
            )
        )
        fields = map(
            {"y": new_date.year, "m": new_date.month, "d": new_date.day}.get, order
        )
        min_width = 1 if re.search("[A-Za-z]", written) else 2
        return _DATE_FIELD.sub(
            lambda field: _format_date_field(field, next(fields), min_width), written
        )

    return pseudonymise_date


def _format_date_field(field: re.Match, number: int, min_width: int) -> str:
    if field[1]:
        return f"{number:0{min_width}}{_DAY_SUFFIXES.get(number, 'th') if field[2] else ''}"
    name = _MONTHS[number - 1][
        : (
            None
            if field[0].title() in _MONTHS and field.string[field.end()] != "."
            else 3
        )
    ]
    return (
        name.upper()
        if field[0].isupper()
        else name.lower() if field[0].islower() else name
    )


class PersonalFormat(NamedTuple):
    """A kind of personal data, with its regex pattern and pseudonymisation function.

    The pattern has no capturing groups, and every match contains a digit or a colon.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[str, Feistel], str | None]


def build_personal_formats(day_first: bool = False) -> list[PersonalFormat]:
    """Return the formats in priority order. ``day_first`` controls how ambiguous dates like 03/04/2020 are parsed."""
    # With dots or slashes, a year before 1700 is far more likely to be part of a version or reference number.
    year = r"(?:1[7-9]|20)[0-9]{2}"
    any_year = r"(?:1[0-9]|20)[0-9]{2}"
    day_or_month = r"[0-9]{1,2}"
    day = rf"{day_or_month}(?:st|nd|rd|th)?"
    dmy = _make_date_pseudonymiser("dmy")
    mdy = _make_date_pseudonymiser("mdy")
    # Global, unique local and link-local addresses.
    ipv6 = r"(?ai:(?:[23][0-9a-f]|f[c-e])[0-9a-f]{2}(?:::?[0-9a-f]{1,4}){1,7}(?:::)?)(?!\.[0-9])"
    north_american = (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    )
    international = r"\+[1-9][0-9]{0,2}(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12}"
    grouped_card = r"[2-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
    return [
        PersonalFormat("ip_address", ipv6, _pseudonymise_ipv6),
        PersonalFormat(
            "iban",
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
            _pseudonymise_iban,
        ),
        PersonalFormat(
            "card", rf"[2-6][0-9]{{12,18}}|{grouped_card}", _pseudonymise_card
        ),
        PersonalFormat(
            "ip_address",
            r"(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.[0-9])",
            _pseudonymise_ipv4,
        ),
        PersonalFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
        PersonalFormat(
            "phone", f"{north_american}|{international}", _pseudonymise_phone
        ),
        PersonalFormat(
            "date",
            rf"{any_year}-{day_or_month}-{day_or_month}|{year}(?:/{day_or_month}/|\.{day_or_month}\.){day_or_month}",
            _make_date_pseudonymiser("ymd"),
        ),
        PersonalFormat(
            "date",
            rf"{day_or_month}\.{day_or_month}\.{year}|{day}(?:\.? | of |-){_MONTH}(?:,? |-){any_year}",
            dmy,
        ),
        PersonalFormat(
            "date", rf"(?=[A-Za-z.]{{3,9}}+ [0-9]){_MONTH} {day},? {any_year}", mdy
        ),
        PersonalFormat(
            "date",
            rf"{day_or_month}(?:/{day_or_month}/|-{day_or_month}-){year}",
            dmy if day_first else mdy,
        ),
    ]
