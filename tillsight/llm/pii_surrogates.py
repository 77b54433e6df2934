"""Generate format-preserving surrogates for PII entities.

A surrogate is derived from an entity's kind, its *shape* and a keyed digest, never from its value. The
shape retains only what the surrogate has to match: script, gender, length and punctuation.
"""

import hashlib
import string
import unicodedata
from collections.abc import Sequence
from typing import TypeVar

from tillsight.llm.pii_detection import (
    GIVEN_NAMES,
    NUMBER_KINDS,
    Mention,
    iban_remainder,
    luhn_remainder,
    get_script,
)

# From this attempt on, the shape's value space is treated as exhausted and the shape is lengthened.
WIDEN_FROM_ATTEMPT = 12

# Consonants and vowels for synthetic names, by script.
_CONSONANTS_AND_VOWELS = {
    "latin": ("bdfghklmnprstv", "aeiou"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "greek": ("βγδζκλμνπρστ", "αειο"),
}
# Suffixes for synthetic names, by kind, script and gender.
_NAME_SUFFIXES = {
    ("given_name", "latin"): {
        "female": "lia na ra",
        "male": "ld no rt",
        "unknown": "l n s",
    },
    ("given_name", "cyrillic"): {
        "female": "лия на ра",
        "male": "мир н слав",
        "unknown": "ня ша",
    },
    ("given_name", "greek"): {
        "female": "λία νη ρα",
        "male": "λης νος ρος",
        "unknown": "λι νι",
    },
    ("surname", "latin"): {"unknown": "ford ley man rez son"},
    ("surname", "cyrillic"): {"female": "кова лина рева", "male": "ков лин рев"},
    ("surname", "greek"): {"female": "δάκη πούλου", "male": "δάκης πουλος"},
}
_NAME_KINDS = ("given_name", "surname")
# Shape placeholders for any hexadecimal digit.
_HEX_PLACEHOLDERS = {"x": "0123456789abcdef", "X": "0123456789ABCDEF"}
_OCTET_RANGES = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
_ASCII_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

Option = TypeVar("Option")


def get_shape(mention: Mention) -> str:
    """Return script and gender for a name; otherwise the value with each letter and digit reduced to its class."""
    kind, value = mention.kind, mention.value
    if kind in _NAME_KINDS:
        script = get_script(value[0])
        return f"{script if script in _CONSONANTS_AND_VOWELS else 'latin'} {mention.gender}"
    if kind == "ipv6" or kind == "secret" and not value.isdigit():
        for placeholder, digits in _HEX_PLACEHOLDERS.items():
            if set(value) <= {*digits, ":"}:
                return "".join(char if char == ":" else placeholder for char in value)
    # Preserve a card's network digit and an IBAN's country code.
    prefix_length = {"card": 1, "iban": 2}.get(kind, 0)
    return value[:prefix_length] + "".join(
        _get_alphabet(char)[0] for char in value[prefix_length:]
    )


def generate_surrogate(kind: str, shape: str, entity_digest: str, attempt: int) -> str:
    """Generate a deterministic surrogate, seeded by ``entity_digest`` and ``attempt``."""
    rng = _DeterministicRng(f"{entity_digest} {attempt}")
    if kind in _NAME_KINDS:
        return _generate_name(kind, *shape.split(), rng, attempt)
    extra_length = max(0, attempt - WIDEN_FROM_ATTEMPT + 1)
    if kind == "ipv4":
        return ".".join(
            str(rng.pick(range(256) if extra_length else _OCTET_RANGES[len(octet)]))
            for octet in shape.split(".")
        )
    if kind == "street":
        return " ".join(
            _generate_street_word(word, rng)
            for word in (shape + shape[-1] * extra_length).split()
        )
    if kind == "card":
        payload = shape[0] + _fill_shape(shape[2:] + "0" * extra_length, rng)
        return f"{payload}{-luhn_remainder(payload + '0') % 10}"
    if kind == "iban":
        country = shape[:2]
        account = _fill_shape(shape[4:] + "0" * extra_length, rng)
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    return _fill_shape("0" * extra_length + shape, rng)


def match_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's formatting and letter case to a surrogate."""
    if kind in NUMBER_KINDS:
        chars = iter(surrogate)
        return "".join(
            next(chars) if old.isalnum() else old for old in original
        ) + "".join(chars)
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind in _NAME_KINDS:
        return surrogate.capitalize()
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(original.ljust(len(surrogate)), surrogate)
    )


class _DeterministicRng:
    """Seeded pseudorandom generator that is reproducible across processes and Python versions."""

    def __init__(self, seed: str):
        self._state = seed.encode()

    def pick(self, options: Sequence[Option]) -> Option:
        self._state = hashlib.blake2b(self._state, digest_size=32).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]


def _generate_name(
    kind: str, script: str, gender: str, rng: _DeterministicRng, attempt: int
) -> str:
    """Pick a common given name on early attempts; otherwise generate a synthetic name that lengthens with retries."""
    if kind == "given_name" and attempt < 2 and (script, gender) in GIVEN_NAMES:
        return rng.pick(GIVEN_NAMES[script, gender].split()).lower()
    stem = "".join(
        rng.pick(letters)
        for letters in _CONSONANTS_AND_VOWELS[script] * (2 + attempt // 3)
    )
    return stem + rng.pick(_NAME_SUFFIXES[kind, script][gender].split())


def _generate_street_word(shape: str, rng: _DeterministicRng) -> str:
    """Generate a house number without a leading zero, or a name of alternating consonants and vowels."""
    chars = []
    for i, placeholder in enumerate(shape):
        letter_groups = _CONSONANTS_AND_VOWELS.get(get_script(placeholder))
        options = letter_groups[i % 2] if letter_groups else _get_alphabet(placeholder)
        chars.append(rng.pick(options if i else options.lstrip("0")))
    return "".join(chars)


def _fill_shape(shape: str, rng: _DeterministicRng) -> str:
    return "".join(
        rng.pick(_HEX_PLACEHOLDERS.get(placeholder) or _get_alphabet(placeholder))
        for placeholder in shape
    )


def _get_alphabet(char: str) -> str:
    """Return the letters or digits of the same script and case in ``char``'s Unicode block.

    A non-alphanumeric character is returned unchanged.
    """
    if not char.isalnum():
        return char
    if char.isascii():
        return next(alphabet for alphabet in _ASCII_ALPHABETS if char in alphabet)
    block_start = ord(char) // 128 * 128
    char_class = _get_character_class(char)
    return "".join(
        other
        for other in map(chr, range(block_start, block_start + 128))
        if _get_character_class(other) == char_class
    )


def _get_character_class(char: str) -> tuple[str, str, bool]:
    """Return the script, Unicode category and whether case conversion round-trips (it does not for ß)."""
    return (
        get_script(char),
        unicodedata.category(char),
        char.swapcase().swapcase() == char,
    )
