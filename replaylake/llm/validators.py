"""Checksum and range validators that reject strings which only match an identifier's format."""

import ipaddress
import re
from contextlib import suppress
from datetime import date

# Check letters for Spanish ID numbers, indexed by the number modulo 23.
_SPANISH_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def has_digits(text: str, fewest: int, most: int) -> bool:
    return fewest <= sum(map(text.count, "0123456789")) <= most


def passes_luhn(number: str) -> bool:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum is a multiple of 10."""
    weighted = (
        int(digit) << position % 2
        for position, digit in enumerate(reversed(_extract_digits(number)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def is_iban(account: str) -> bool:
    """Validate an IBAN's length and ISO 13616 checksum.

    With the first four characters moved to the end and A to Z mapped to 10 to 35, the number must be 1 modulo 97.
    """
    account = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in account[4:] + account[:4])
    return 15 <= len(account) <= 34 and int(number) % 97 == 1


def is_french_insurance_number(number: str) -> bool:
    """Validate the two mod-97 check digits against the first 13 digits. Corsica's codes 2A and 2B map to 19 and 18."""
    number = number.replace(" ", "").replace("2A", "19").replace("2B", "18")
    return number.isdigit() and int(number[13:]) == 97 - int(number[:13]) % 97


def is_spanish_id(number: str) -> bool:
    """Validate the mod-23 check letter of a DNI or NIE. The NIE prefixes X, Y and Z map to 0, 1 and 2."""
    return (
        number[-1]
        == _SPANISH_CHECK_LETTERS[
            int(number[:8].translate(str.maketrans("XYZ", "012"))) % 23
        ]
    )


def is_dotted_quad(address: str) -> bool:
    """Check that every octet is at most 255. Octets may have any number of digits, so they are compared as strings."""
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def is_date(text: str) -> bool:
    """Check for a valid date from 1900 to 2099 in year-month-day, day-month-year or month-day-year order."""
    parts = [int(part) for part in re.findall("[0-9]+", text)]
    if len(parts) == 3:
        for year, month, day in (parts, parts[::-1], (parts[2], parts[0], parts[1])):
            with suppress(ValueError):
                if 1900 <= date(year, month, day).year <= 2099:
                    return True
    return False
