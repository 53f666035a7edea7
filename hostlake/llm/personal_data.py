"""Task-local helpers for detecting personal data (PII) in text and generating format-preserving surrogates.

An *entity* is a kind and a normalized value shared by all its mentions, such as the digits of a card number. A
surrogate is generated for the normalized value and then formatted to match each mention.
"""

import hmac
import ipaddress
from collections.abc import Callable
from random import Random
from typing import NamedTuple

import regex

from hostlake.llm.names import (
    NAME_PREFILTER_PATTERN,
    Names,
    get_replacement_alphabet,
    find_names,
    generate_surrogate_name,
)

# A surrogate may grow by one character each time this many attempts collide.
ATTEMPTS_PER_LENGTH = 17

# Matches every text that contains a mention, and is much faster than the full patterns below.
PII_PREFILTER_PATTERN = rf"[0-9@]|AKIA|ASIA|AIza|gh[opsru]_|sk[-_]|xox.-|(?i:pass|pwd|secret|token|key).{{0,8}}[:=]|{NAME_PREFILTER_PATTERN}"


class Mention(NamedTuple):
    """An occurrence of an entity in a text, with its character offsets."""

    start: int
    end: int
    kind: str
    value: str


class _EntityType(NamedTuple):
    """The regex pattern, match validator, normalizer and surrogate generator for one kind of entity."""

    pattern: str
    accepts: Callable[[str], bool]
    value_of: Callable[[str], str]
    invent: Callable[[str, Random, int], str]


def find_mentions(text: str, known_names: Names = ()) -> list[Mention]:
    """Return all mentions in text order. Each entity type's matches are masked for later types, so none overlap."""
    mentions = []
    for name, entity_type in _ENTITY_TYPES.items():
        matches = [
            match
            for match in regex.finditer(entity_type.pattern, text)
            if entity_type.accepts(match[0])
        ]
        mentions += (
            Mention(*match.span(), name, entity_type.value_of(match[0]))
            for match in matches
        )
        text = replace_spans(
            text, [(*match.span(), "\0" * len(match[0])) for match in matches]
        )
    mentions += (
        Mention(start, end, kind, text[start:end].lower())
        for kind, start, end in find_names(text, known_names)
    )
    return sorted(mentions)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a surrogate of the same kind and format that can only be linked to ``value`` with ``key``."""
    random = Random(hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256"))
    leeway = attempt // ATTEMPTS_PER_LENGTH
    return (
        _ENTITY_TYPES[kind].invent(value, random, leeway)
        if kind in _ENTITY_TYPES
        else generate_surrogate_name(kind, value, random, leeway)
    )


def match_formatting(original: str, kind: str, surrogate: str) -> str:
    """Apply the separators and letter case of the original mention to its surrogate."""
    if kind not in _ENTITY_TYPES:
        return surrogate.upper() if original.isupper() else surrogate.title()
    if _ENTITY_TYPES[kind].value_of is _strip_separators:
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        ) + "".join(surrogate_chars)
    if _ENTITY_TYPES[kind].value_of is str:
        return surrogate
    pairs = zip(original.rjust(len(surrogate)), surrogate, strict=True)
    return "".join(new.upper() if old.isupper() else new for old, new in pairs)


def replace_spans(text: str, replacements: list[tuple[int, int, str]]) -> str:
    """Replace spans of ``text``, given as ``(start, end, replacement)`` tuples sorted by position."""
    parts, position = [], 0
    for start, end, replacement in replacements:
        parts += text[position:start], replacement
        position = end
    return "".join([*parts, text[position:]])


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << (position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _strip_separators(mention: str) -> str:
    return "".join(filter(str.isalnum, mention))


def _is_card(mention: str) -> bool:
    """Validate a card number. One in ten numbers passes the Luhn check, so unusual lengths also need a network prefix."""
    digits = _strip_separators(mention)
    return luhn_remainder(digits) == 0 and (len(digits) == 16 or digits[0] in "23456")


def _is_ipv6(mention: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(mention)) >= 2**124 and any(
            map(str.isdigit, mention)
        )
    except ValueError:
        return False


def _fake_same_format(value: str, random: Random, leeway: int = 0) -> str:
    """Randomize digits and letters, preserving character class, script and case. Hexadecimal stays hexadecimal."""
    is_hex = regex.fullmatch("[0-9a-f:-]{8,}", value)
    alphabets = (get_replacement_alphabet(char) for char in value + "0" * leeway)
    return "".join(
        random.choice(alphabet[:6] if is_hex and alphabet.isalpha() else alphabet)
        for alphabet in alphabets
    )


def _fake_email(value: str, random: Random, leeway: int) -> str:
    local_part, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    return f"{_fake_same_format(local_part, random, leeway)}@{_fake_same_format(host, random)}.{tld}"


def _fake_ipv4(value: str, random: Random, leeway: int) -> str:
    """Generate an IPv4 address, preserving each octet's digit count unless repeated collisions require a wider range."""
    ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    octets = (
        random.choice(range(256) if leeway else ranges_by_length[len(octet)])
        for octet in value.split(".")
    )
    return ".".join(map(str, octets))


def _fake_ipv6(value: str, random: Random, leeway: int) -> str:
    groups = [
        group.zfill(4) if group and leeway else group for group in value.split(":")
    ]
    return value[0] + "".join(
        char if char == ":" else f"{random.randrange(1, 16):x}"
        for char in ":".join(groups)[1:]
    )


def _fake_card(value: str, random: Random, leeway: int) -> str:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the network."""
    payload = value[0] + _fake_same_format(value[1:-1], random, leeway)
    return payload + str(-luhn_remainder(payload + "0") % 10)


def _fake_iban(value: str, random: Random, leeway: int) -> str:
    country = value[:2]
    account = _fake_same_format(value[4:], random, leeway)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def _fake_national_id(value: str, random: Random, leeway: int) -> str:
    number = f"{random.randrange(1, 666):03d}{random.randrange(1, 100):02d}{random.randrange(1, 10_000):04d}"
    return number + _fake_same_format("", random, leeway)


def _fake_phone(value: str, random: Random, leeway: int) -> str:
    """Generate a phone number, preserving a trunk prefix of 0. Area and exchange codes begin with 2 to 9."""
    digits = list(_fake_same_format(value, random, leeway))
    digits[0], digits[3] = (
        "0" if value[0] == "0" else random.choice("23456789")
    ), random.choice("23456789")
    return "".join(digits)


# Boundary assertions: a number must not be part of a Latin word, a decimal or a longer code.
_BEFORE = r"(?<![0-9A-Za-z_]|[0-9][.-])"
_AFTER = r"(?![0-9A-Za-z_]|[.-][0-9])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SECRET_NAME = (
    r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?"""
)
_ASSIGNMENT = r""" {0,3}(?:= {0,3}["']?|: {0,3}(?:["']|(?=\S{0,64}[0-9])))"""

# In order of precedence. Anything before \K is context that is excluded from the match and left unchanged.
_ENTITY_TYPES = {
    "access_key": _EntityType(
        r"\b(?:AKIA|ASIA)\K[0-9A-Z]{16}\b|\b(?:AIza|gh[opsru]_|sk-|sk_live_|xox[abprs]-)\K[0-9A-Za-z][\w-]{19,}",
        bool,
        str,
        _fake_same_format,
    ),
    "email": _EntityType(
        r"(?<![\w%+-])\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}",
        bool,
        str.lower,
        _fake_email,
    ),
    "secret": _EntityType(
        rf"""{_SECRET_NAME}{_ASSIGNMENT}\K(?>[^\s"',;\0]{{5,}}[\p{{L}}\p{{N}}])(?![_-]?\0)""",
        lambda mention: len(_strip_separators(mention)) >= 4,
        str,
        _fake_same_format,
    ),
    "iban": _EntityType(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
        lambda mention: iban_remainder(_strip_separators(mention)) == 1,
        _strip_separators,
        _fake_iban,
    ),
    "ipv4": _EntityType(
        rf"(?<![0-9A-Za-z_]|[0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9A-Za-z_]|\.[0-9])",
        bool,
        str,
        _fake_ipv4,
    ),
    "ipv6": _EntityType(
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::{1,2}[0-9A-Fa-f]{1,4}){1,7}(?![\w:])",
        _is_ipv6,
        str.lower,
        _fake_ipv6,
    ),
    "card": _EntityType(
        rf"{_BEFORE}(?<!\+)[0-9]{{4}}(?:[0-9]{{9,15}}|(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{5}}){_AFTER}",
        _is_card,
        _strip_separators,
        _fake_card,
    ),
    "national_id": _EntityType(
        rf"{_BEFORE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_AFTER}",
        bool,
        _strip_separators,
        _fake_national_id,
    ),
    "phone": _EntityType(
        rf"{_BEFORE}(?:(?:\+?1[ .-]?)?\K(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}"
        r"|\+(?:[17]|[0-9]{3}(?=[ .-])|[0-9]{2})[ .-]?\K(?:\([0-9]{1,4}\) ?)?[0-9](?:[ .-]?[0-9]){6,11}"
        rf"|0[1-9](?:[ .][0-9]{{2}}){{4}}|0[1-9][0-9]{{1,3}}[ /-][0-9]{{3,4}} ?[0-9]{{3,4}}){_AFTER}",
        bool,
        _strip_separators,
        _fake_phone,
    ),
}
