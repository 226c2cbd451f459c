"""Surrogate generation, seeded by a secret key, that preserves an entity's type, gender, script and format."""

from __future__ import annotations

import hmac
import re
import unicodedata
from collections.abc import Mapping, Sequence
from ipaddress import ip_address
from random import Random

from rollbook.llm.entities import STREET_WORDS, iban_remainder, luhn_sum, detect_script

# From this attempt on, the candidate space expands beyond the entity's exact format or the name lists.
WIDENING_ATTEMPT = 9

VOWELS, CONSONANTS = "aeiou", "bdfgklmnprstv"
OCTETS_BY_DIGITS = {1: (1, 9), 2: (10, 99), 3: (100, 223)}

NameLists = Mapping[str, Mapping[str, Sequence[str]]]


def generate_surrogate(
    key: bytes, kind: str, value: str, attempt: int, names: NameLists
) -> str:
    """Generate the candidate surrogate for ``attempt``, in the same canonical form as ``value``."""
    rng = _keyed_rng(key, kind, value, attempt)
    widening = attempt // WIDENING_ATTEMPT
    if kind.endswith("_name"):
        return _name(kind.removesuffix("_name"), value, widening, names, rng)
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        domain_stem, _, tld = domain.rpartition(".")
        return f"{_randomize_characters(local_part + '0' * widening, rng)}@{_randomize_characters(domain_stem, _keyed_rng(key, 'domain', domain))}.{tld}"
    if kind == "card":
        payload = value[0] + _randomize_characters(value[1:-1], rng)
        return f"{payload}{-luhn_sum(payload + '0') % 10}"
    if kind == "iban":
        payload = _randomize_characters(value[4:], rng)
        return (
            f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + payload):02}{payload}"
        )
    if kind == "ipv4":
        octet_ranges = (
            (0, 255) if widening else OCTETS_BY_DIGITS[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.randint(*bounds)) for bounds in octet_ranges)
    if kind == "ipv6":
        return ip_address(
            re.sub(r"\w+", lambda match: _random_hex(len(match[0]), rng), value)
        ).compressed
    if kind in ("phone", "national_id"):
        return f"{rng.randint(2, 8)}{_randomize_characters(value[1:], rng)}"
    if kind == "street":
        return re.sub(
            rf"({STREET_WORDS})|\w",
            lambda match: match[1] or _random_char_of_same_class(match[0], rng),
            value,
        )
    if re.fullmatch("[0-9a-f]*[a-f][0-9a-f]*", value[:256]):
        return _random_hex(len(value), rng)
    return _randomize_characters(value + "0" * widening, rng)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the mention's separators or letter case to the surrogate."""
    if kind in ("card", "iban", "phone", "national_id"):
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in mention
        )
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind in ("email", "street"):
        upper_indices = {index for index, char in enumerate(mention) if char.isupper()}
        return "".join(
            char.upper() if index in upper_indices else char
            for index, char in enumerate(surrogate)
        )
    return surrogate.capitalize() if kind.endswith("_name") else surrogate


def _keyed_rng(key: bytes, *parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))


def _random_hex(length: int, rng: Random) -> str:
    return "".join(rng.choices("0123456789abcdef", k=length))


def _name(
    name_type: str, value: str, widening: int, names: NameLists, rng: Random
) -> str:
    """Sample a name from the lists. Widening adds random prefixes, since the ending indicates gender."""
    name_lists = names.get(detect_script(value))
    if name_lists is None:
        return _randomize_characters(value + value[-1] * widening, rng)
    if name_type == "family" and value.endswith(
        tuple(name_lists.get("female_endings", ()))
    ):
        name_type = "female_family"
    candidates = (
        [*name_lists["female"], *name_lists["male"]]
        if name_type == "given"
        else name_lists[name_type]
    )
    prefixes = [
        name[: rng.randint(2, 4)] for name in rng.choices(candidates, k=widening)
    ]
    return "".join([*prefixes, rng.choice(candidates)]).lower()


def _random_char_of_same_class(char: str, rng: Random) -> str:
    """Replace vowels with vowels and consonants with consonants to keep words pronounceable. Digits map to 1-9."""
    if char.isdigit():
        return str(rng.randint(1, 9))
    if detect_script(char) != "LATIN":
        return _randomize_characters(char, rng)
    return rng.choice(
        VOWELS if unicodedata.normalize("NFD", char)[0] in VOWELS else CONSONANTS
    )


def _randomize_characters(text: str, rng: Random) -> str:
    """Replace each letter and digit with a random nearby code point of the same script and Unicode category."""

    def sample_replacement(char: str) -> str:
        block_start = ord(char) & ~0x7F
        char_class = (unicodedata.category(char), detect_script(char))
        while True:
            candidate = chr(block_start + rng.getrandbits(7))
            if (
                unicodedata.category(candidate),
                detect_script(candidate),
            ) == char_class:
                return candidate

    return "".join(
        sample_replacement(char) if char.isalnum() else char for char in text
    )
