"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache
from typing import NamedTuple

from wakeline.llm.feistel import Feistel

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_CENTURIES = ("19", "20")

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_FORMATS = (
    [str(month) for month in range(1, 13)],
    [month[:3] for month in _MONTHS],
    _MONTHS,
)

# Country codes by IBAN length. IBANs from other countries are assumed to end at their last group.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}

# Access token prefixes of well-known services.
_TOKEN_PREFIXES = "gh[opsur]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|AIza"

# A text with no match for this pattern cannot match any format.
PREFILTER_PATTERN = f"[0-9@=:]|AKIA|{_TOKEN_PREFIXES}"

# Valid IPv4 octet values by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Valid area, group and serial numbers for US social security numbers.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Characters are permuted within their own alphabet: digits, ASCII letters or accented Latin-1 letters.
_ACCENTED = "".join(chr(code) for code in range(0xC0, 0x100) if chr(code).isalpha())
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "".join(filter(str.islower, _ACCENTED)),
    "".join(filter(str.isupper, _ACCENTED)),
)
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")

# Permuting takes time quadratic in the length, so a secret is permuted in blocks of this many characters.
_SECRET_BLOCK_SIZE = 512


class PiiFormat(NamedTuple):
    """A PII format. ``pattern`` captures a candidate as ``value``; ``permute`` returns ``None`` if it is invalid."""

    pattern: re.Pattern
    permute: Callable[[str, Feistel], str | None]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_matches(value: str, pattern: str, replacements: Iterable[str]) -> str:
    replacements = iter(replacements)
    return re.sub(pattern, lambda _: next(replacements), value)


@cache
def _script_alphabet(character: str) -> str:
    """Return the alphanumerics in the same Unicode category and 256-code-point block as ``character``.

    Latin-1 and non-alphanumeric characters return only themselves. Categories come from Unicode 3.2, which
    Python keeps frozen, so pseudonyms are stable across upgrades.
    """
    category = unicodedata.ucd_3_2_0.category
    block_start = ord(character) & ~0xFF
    if not block_start or not character.isalnum() or category(character)[0] not in "LN":
        return character
    block_chars = filter(str.isalnum, map(chr, range(block_start, block_start + 0x100)))
    return "".join(
        other for other in block_chars if category(other) == category(character)
    )


def _permute_characters(
    value: str, cipher: Feistel, tweak: str, alphabets: tuple[str, ...] = _ALPHABETS
) -> str:
    """Permute ``value``, keeping each character in its alphabet. Characters with no alphabet are unchanged."""
    domains = [
        next(
            (alphabet for alphabet in alphabets if character in alphabet),
            _script_alphabet(character),
        )
        for character in value
    ]
    return "".join(cipher.permute_fields(value, domains, tweak))


def _match_case(template: str, value: str) -> str:
    return "".join(
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(template, value)
    )


def _luhn_check_digit(payload: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(payload), 1)
        )
        % 10
    )


def _permute_card(value: str, cipher: Feistel) -> str | None:
    """Permute a card number, preserving the leading industry digit and whether it starts like a year (19 or 20)."""
    digits = _extract_digits(value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[:-1]
    while True:
        payload = payload[0] + _permute_characters(
            payload[1:], cipher, f"card {payload[0]}"
        )
        if payload.startswith(_CENTURIES) == digits.startswith(_CENTURIES):
            return _replace_matches(
                value, "[0-9]", payload + _luhn_check_digit(payload)
            )


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def _permute_iban(value: str, cipher: Feistel) -> str | None:
    compact = value.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(account) < 11 or check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, cipher, f"iban {country}")
    return _replace_matches(
        value, "[^ ]", country + _iban_check_digits(country, account) + account
    )


def _permute_ssn(value: str, cipher: Feistel) -> str | None:
    fields = [int(part) for part in value.split("-")]
    if not all(number in allowed for number, allowed in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_fields(fields, _SSN_FIELDS, "ssn")
    )


def _permute_phone(value: str, cipher: Feistel) -> str | None:
    """Permute at most the last ten digits, so a number maps consistently with or without its country code."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - 10, value.startswith("+"))
    return _replace_matches(
        value,
        "[0-9]",
        digits[:prefix_len] + _permute_characters(digits[prefix_len:], cipher, "phone"),
    )


def _permute_ipv4(value: str, cipher: Feistel) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    domains = [_OCTETS[len(part)] for part in parts]
    if not all(octet in allowed for octet, allowed in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, domains, "ipv4")))


def _permute_ipv6(value: str, cipher: Feistel) -> str | None:
    """Permute only non-zero digits, so an address maps consistently regardless of case or zero compression."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    nonzero = re.sub("[0:]", "", value)
    permuted = _permute_characters(
        nonzero.lower(), cipher, "ipv6", ("123456789", "abcdef")
    )
    return (
        _replace_matches(value, "[^0:]", _match_case(nonzero, permuted))
        if _extract_digits(value)
        else None
    )


def _permute_day(day: date, cipher: Feistel) -> date:
    return date.fromordinal(
        *cipher.permute_fields([day.toordinal()], [_DATE_ORDINALS], "date")
    )


def _permute_date(value: str, cipher: Feistel) -> str | None:
    """Permute a date consistently across formats. Slash dates that end in the year are parsed month first."""
    date_format = (
        "%Y{0}%m{0}%d".format(value[4])
        if value[:4].isdigit()
        else "%m/%d/%Y" if "/" in value else "%d.%m.%Y"
    )
    fields = dict(zip(date_format[1::3], map(int, re.findall("[0-9]+", value))))
    try:
        day = date(fields["Y"], fields["m"], fields["d"])
    except ValueError:
        return None
    return _permute_day(day, cipher).strftime(date_format)


def _permute_day_first_date(value: str, cipher: Feistel) -> str | None:
    """Cycle-walk a slash date with a day above 12 to another such date, so it still parses as day first."""
    dotted = _permute_date(value.replace("/", "."), cipher)
    while dotted and int(dotted[:2]) <= 12:
        dotted = _permute_date(dotted, cipher)
    return dotted and dotted.replace(".", "/")


def _date_field_order(value: str) -> str:
    is_month_first = value[0].isalpha() or (
        "/" in value and int(value.partition("/")[0]) <= 12
    )
    return "mdy" if is_month_first else "dmy"


def _permute_written_date(value: str, cipher: Feistel) -> str | None:
    """Cycle-walk a date with a month name or a one-digit field to one with the same field lengths and order."""
    order = _date_field_order(value)
    fields = dict(zip(order, re.findall(r"\w+", value)))
    months = next(
        (
            month_format
            for month_format in _MONTH_FORMATS
            if fields["m"].lstrip("0") in month_format
        ),
        [],
    )
    try:
        day = date(
            int(fields["y"]),
            months.index(fields["m"].lstrip("0")) + 1,
            int(fields["d"]),
        )
    except ValueError:
        return None
    while True:
        day = _permute_day(day, cipher)
        unpadded = {"d": str(day.day), "m": months[day.month - 1], "y": str(day.year)}
        formatted = [
            "0" * field.startswith("0") + unpadded[name]
            for name, field in fields.items()
        ]
        pseudonym = _replace_matches(value, r"\w+", formatted)
        if (
            list(map(len, formatted)) == list(map(len, fields.values()))
            and _date_field_order(pseudonym) == order
        ):
            return pseudonym


def _permute_email(value: str, cipher: Feistel) -> str:
    """Permute an email address consistently regardless of ASCII case, preserving the top-level domain."""
    name, _, tld = value.rpartition(".")
    permuted = _permute_characters(name.encode().lower().decode(), cipher, "email")
    return f"{_match_case(name, permuted)}.{tld}"


def _permute_secret(value: str, cipher: Feistel) -> str:
    alphabets = (
        *_HEX_ALPHABETS,
        string.ascii_lowercase[6:],
        string.ascii_uppercase[6:],
    )
    blocks = []
    for start in range(0, len(value), _SECRET_BLOCK_SIZE):
        tweak = f"secret from {start}" if start else "secret"
        blocks.append(
            _permute_characters(
                value[start : start + _SECRET_BLOCK_SIZE], cipher, tweak, alphabets
            )
        )
    return "".join(blocks)


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so it does not match inside a word or a longer number. An ISO time of day may follow."""
    end_boundary = r"(?:(?![0-9A-Za-z]|[-./][0-9])|(?=T\d\d:))"
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<![0-9][-./])(?P<value>{pattern}){end_boundary}", re.ASCII
    )


_INTERNATIONAL_PHONE = (
    r"\+\d{1,3}[-. ]?(?:\(\d{1,4}\) ?|\d{1,4}[-. ]?)\d{3,4}[-. ]?\d{3,5}"
)
_PAIRED_PHONE = r"\+\d{1,3}[-. ]\d{1,3}(?:[-. ]\d{2,3}){2,4}"
_AMERICAN_PHONE = r"(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}"

# Skip a year that precedes a card number: with the first three groups, one year in ten passes the Luhn check.
_CARD = r"\d{13,19}|(?!(?:19|20)\d\d \d{4}(?:[- ]\d{4}){3}\b)\d{4}(?:[- ]\d{4}){3}|\d{4}[- ]\d{6}[- ]\d{5}"

_KNOWN_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)
_OTHER_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"

_MONTH = "|".join([*_MONTHS, *(month[:3] for month in _MONTHS)])
_DAY_AND_MONTH = rf"\d\d? (?:{_MONTH}),? |(?:{_MONTH}) \d\d?,? |(?:\d/\d\d?|\d\d/\d)/|(?:\d\.\d\d?|\d\d\.\d)\."

# In priority order: when candidates from several formats overlap, the first valid one takes precedence.
FORMATS = {
    "secret": PiiFormat(
        re.compile(
            r"""(?i)(?:token|secret|password|key)["']?\s?[=:]\s?["']?(?P<value>[\w-]{16,})\b""",
            re.ASCII,
        ),
        _permute_secret,
    ),
    "access_key": PiiFormat(
        re.compile(r"\bAKIA(?P<value>[0-9A-Z]{16})\b"), _permute_secret
    ),
    "access_token": PiiFormat(
        re.compile(rf"\b(?:{_TOKEN_PREFIXES})(?P<value>[\w-]{{20,}})\b", re.ASCII),
        _permute_secret,
    ),
    "email": PiiFormat(
        re.compile(
            r"(?<![\w%+-])(?P<value>\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})(?![A-Za-z])"
        ),
        _permute_email,
    ),
    "iban": PiiFormat(
        _compile_number_pattern(f"{_KNOWN_IBAN}|{_OTHER_IBAN}"), _permute_iban
    ),
    "phone": PiiFormat(
        _compile_number_pattern(
            f"{_INTERNATIONAL_PHONE}|{_PAIRED_PHONE}|{_AMERICAN_PHONE}"
        ),
        _permute_phone,
    ),
    "card": PiiFormat(_compile_number_pattern(_CARD), _permute_card),
    "ssn": PiiFormat(_compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    "ipv4": PiiFormat(
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4
    ),
    "ipv6": PiiFormat(
        _compile_number_pattern(
            r"(?<![\dA-Fa-f]{4}:)[\dA-Fa-f]{4}(?:::?[\dA-Fa-f]{1,4}){1,7}(?:::)?"
        ),
        _permute_ipv6,
    ),
    "date": PiiFormat(
        _compile_number_pattern(
            r"(?:19|20)\d\d(?:-\d\d-|/\d\d/)\d\d|(?:\d\d/\d\d/|\d\d\.\d\d\.)(?:19|20)\d\d"
        ),
        _permute_date,
    ),
    "day_first_date": PiiFormat(
        _compile_number_pattern(r"(?:1[3-9]|2\d|3[01])/\d\d/(?:19|20)\d\d"),
        _permute_day_first_date,
    ),
    "written_date": PiiFormat(
        _compile_number_pattern(rf"(?:{_DAY_AND_MONTH})(?:19|20)\d\d"),
        _permute_written_date,
    ),
}
