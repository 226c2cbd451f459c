"""Detect PII in text: names, contact details, account numbers, street and IP addresses, and secrets."""

from __future__ import annotations

import ipaddress
import tomllib
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from importlib.resources import files
from typing import NamedTuple

import regex

FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
FAMILY_NAME = "family_name"

# A given name whose gender cannot be inferred from its document. It is resolved at the corpus level.
GIVEN_NAME = "given_name"

# Lowercase particles that may precede a family name.
PARTICLES = "van der|van den|von der|de la|van|von|del|de|du|da|di|bin|ibn"

# Street type words in an address; in German they are suffixes of the street name.
STREET_WORDS = r"\b(?:street|road|lane|drive|avenue|boulevard|rue|calle|avenida|de|del|des|du|la)\b|(?:straße|gasse|allee)\b"


class Mention(NamedTuple):
    """The text span of a detected entity. All spellings of an entity share the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


class EntityPattern(NamedTuple):
    """The detection rule for one entity type.

    ``hint`` is a cheap RE2 prefilter that matches every text that ``pattern`` matches. ``value`` normalizes a match,
    or returns None for a false positive.
    """

    hint: str
    pattern: str
    value: Callable[[str], str | None]


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )


def iban_remainder(account: str) -> int:
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _alphanumeric_only(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _fold_case(text: str) -> str:
    """Lowercase the text without changing its length."""
    return "".join(char.lower()[0] for char in text)


def _normalize_card(text: str) -> str | None:
    return None if luhn_sum(digits := _alphanumeric_only(text)) % 10 else digits


def _normalize_iban(text: str) -> str | None:
    return account if iban_remainder(account := _alphanumeric_only(text)) == 1 else None


def _normalize_ip_address(text: str) -> str | None:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return (
        address.packed.hex(":", 2)
        if address.version == 6 and address.ipv4_mapped
        else address.compressed
    )


# Text before \K, such as a country code or a secret's name, is context and is excluded from the match.
ENTITY_PATTERNS = {
    "email": EntityPattern(
        "@", r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}", str.lower
    ),
    "secret": EntityPattern(
        r"A[KS]IA|gh[opsu]_|xox[abp]-|sk-|(?i:passw(?:or)?d|secret|token|key)[\"']?\s*[=:]",
        r"\b(?:A[KS]IA\K[A-Z0-9]{16}\b|(?:gh[opsu]_|xox[abp]-|sk-)\K[A-Za-z0-9_-]{20,})"
        r"|(?i:passw(?:or)?d|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?"
        r"(?:= ?[\"']?|: ?(?:[\"']|(?=\S{0,64}\d)))"
        r"\K(?=\S{0,8}[A-Za-z0-9]{2})[^\s\"',;]{6,}",
        str,
    ),
    "iban": EntityPattern(
        r"[A-Z]{2}\d\d",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        _normalize_iban,
    ),
    "card": EntityPattern(
        r"\d{4}[ -]?\d{4}",
        r"(?<!\w|\d\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
        _normalize_card,
    ),
    "national_id": EntityPattern(
        r"\d-\d\d-\d",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _alphanumeric_only,
    ),
    "ipv4": EntityPattern(
        r"\d\.\d+\.\d+\.\d",
        r"(?<!\w|\d\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.\d)",
        _normalize_ip_address,
    ),
    "ipv6": EntityPattern(
        r"[0-9a-fA-F]{4}:",
        r"(?i)(?<![\w:])[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){2,7}(?!\w|:\w)",
        _normalize_ip_address,
    ),
    "phone": EntityPattern(
        r"\+\d|\d{3}[\s.-]\d{4}",
        r"(?<![\w+])(?:\+[0-9]{1,3}[\s.-]?)?\K(?:\([0-9]{3}\)\s?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|(?<![\w+])\+(?:[0-9]{1,3}[ .-]\K(?:\([0-9]{1,4}\))?[ .-]?[0-9](?:[ .-]?[0-9]){6,11}"
        r"|[0-9]{1,5}\K[0-9]{10})\b",
        _alphanumeric_only,
    ),
    "street": EntityPattern(
        r" (?:Street|Road|Lane|Drive|[Aa]venue|[Bb]oulevard)|\d,? rue |(?:straße|gasse|allee) \d|Calle |Avenida ",
        r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}+){1,3} (?:Street|Road|Lane|Drive|Avenue|Boulevard)\b"
        r"|\b[0-9]{1,4},? (?:rue|avenue|boulevard)(?: de la| des?| du)?(?: \p{Lu}[\p{L}-]+){1,3}"
        r"|\b\p{Lu}\p{Ll}{2,30}(?:straße|gasse|allee) [0-9]{1,4}(?![.-]?\w)"
        r"|\b(?:Calle|Avenida)(?: de la| del?)?(?: \p{Lu}\p{Ll}+){1,3},? [0-9]{1,4}(?![.-]?\w)",
        _fold_case,
    ),
}


def detect_script(text: str) -> str:
    return unicodedata.name(text[0], "LATIN").split()[0]


def load_default_names() -> dict:
    """Load the packaged titles and per-script name lists."""
    return tomllib.loads(
        files(__package__).joinpath("names.toml").read_text(encoding="utf-8")
    )


class EntityDetector:
    """Detects ``ENTITY_PATTERNS`` and names of up to four parts that follow a title or start with a known given name."""

    def __init__(self, names: Mapping):
        self.scripts = {
            script: {category: entries.split() for category, entries in lexicon.items()}
            for script, lexicon in names.items()
            if script != "titles"
        }
        lexicons = self.scripts.values()
        self.genders = {
            name: gender
            for lexicon in lexicons
            for gender in ("female", "male")
            for name in lexicon[gender]
        }
        self.families = {
            name
            for lexicon in lexicons
            for name in lexicon["family"] + lexicon.get("female_family", [])
        }
        self.titles = {
            title: gender
            for gender, entries in names["titles"].items()
            for title in entries
        }
        given_names, titles = (
            "|".join(map(regex.escape, words)) for words in (self.genders, self.titles)
        )
        caseless = sorted(
            regex.escape(name)
            for name in {*self.genders, *self.families}
            if not name.istitle()
        )
        word = "|".join(
            [r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)?", *caseless]
        )
        part = rf"(?!(?:{titles}) )(?:\p{{Lu}}\. ){{0,3}}(?:(?:{PARTICLES}) )?(?P<part>{word})\b"
        titled_name = rf"(?:(?P<title>{titles}) ){{1,3}}{part}(?: {part}){{0,3}}"
        self.person = regex.compile(
            rf"\b(?:{titled_name}|(?P<part>{given_names})(?: {part}){{1,3}})"
        )
        self.patterns = {
            kind: regex.compile(rule.pattern) for kind, rule in ENTITY_PATTERNS.items()
        }
        self.hints = {kind: rule.hint for kind, rule in ENTITY_PATTERNS.items()} | {
            "person": f"(?:{given_names}|{titles}) "
        }

    def mentions(self, text: str, kinds: list[str]) -> list[Mention]:
        """Return mentions of the given ``kinds`` (keys of ``hints``) in text order.

        Overlaps are resolved by keeping the earliest mention, then the longest.
        """
        candidates = [mention for kind in kinds for mention in self._search(text, kind)]
        non_overlapping = []
        for mention in sorted(
            candidates, key=lambda mention: (mention.start, -mention.end)
        ):
            if not non_overlapping or mention.start >= non_overlapping[-1].end:
                non_overlapping.append(mention)
        return non_overlapping

    def _search(self, text: str, kind: str) -> Iterator[Mention]:
        if kind == "person":
            yield from self._people(text)
            return
        for match in self.patterns[kind].finditer(text):
            if value := ENTITY_PATTERNS[kind].value(match[0]):
                yield Mention(*match.span(), kind, value)

    def _people(self, text: str) -> Iterator[Mention]:
        """Yield every occurrence of each part of a detected name, so 'Jane Smith' also flags a standalone 'Smith'."""
        kind_by_name = {}
        for match in self.person.finditer(text):
            for name, kind in self._name_kinds(
                match.captures("title"), match.captures("part")
            ):
                if kind != GIVEN_NAME or name.lower() not in kind_by_name:
                    kind_by_name[name.lower()] = kind
        if kind_by_name:
            for word in regex.finditer(
                r"\b(?:\p{Lu}['’])?[\p{Lu}\p{Lo}][\p{L}\p{M}]+\b", text
            ):
                if kind := kind_by_name.get(word[0].lower()):
                    yield Mention(*word.span(), kind, word[0].lower())

    def _name_kinds(
        self, titles: list[str], parts: list[str]
    ) -> Iterator[tuple[str, str]]:
        """Classify name parts by lookup. An unknown part is a family name unless it is the first of several parts."""
        gender_hints = [
            *map(self.titles.get, titles),
            *map(self.genders.get, parts[:-1]),
        ]
        given_name_kind = next(
            (
                f"{gender}_name"
                for gender in gender_hints
                if gender in ("female", "male")
            ),
            GIVEN_NAME,
        )
        for i, part in enumerate(parts):
            for name in part.split("-"):
                if gender := self.genders.get(name.capitalize()):
                    yield name, f"{gender}_name"
                else:
                    is_given_name = (
                        i == 0
                        and len(parts) > 1
                        and name.capitalize() not in self.families
                    )
                    yield name, given_name_kind if is_given_name else FAMILY_NAME
