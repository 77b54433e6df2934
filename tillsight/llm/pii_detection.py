"""Detect personally identifiable information (PII) and credentials in a text."""

import ipaddress
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
    "Julia Laura Linda Lucía Maria María Marie Mary Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Ahmed Antonio Bob Carlos Daniel David François Hans Jacques James Javier John José Juan "
    "Klaus Louis Lukas Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
}
# Honorifics that precede a name, by implied gender.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа",
    "male": "Herr Monsieur Mr Señor Sr Господин",
    "unknown": "Dr Prof",
}
# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "mein Name ist",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
)
# Street types, by whether they come after the number and name or before the name and number.
STREET_WORDS = {
    "after": "Avenue Boulevard Drive Lane Road Street",
    "before": "Avenida Calle Paseo проспект улица οδός",
}
# Suffixes that mark the female form of a surname, by script.
FEMALE_SURNAME_ENDINGS = {"cyrillic": ("а", "я"), "greek": ("ου", "η", "ή", "α", "ά")}
# Entity kinds in which spaces and punctuation are only formatting.
NUMBER_KINDS = ("iban", "card", "account", "ssn", "phone")

_SECRET_LABELS = "(?i:password|passwd|secret|token|api[_-]?key)"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_LONG_NUMBER_PATTERN = r"(?<![\w+]|\d\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b"
_STREET_NAME_PATTERN = r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){0,2}"
_STREET_WORD_PATTERNS = {
    side: "|".join(words.split()) for side, words in STREET_WORDS.items()
}
# (kind, pattern) pairs in order of precedence. Anything before \K is context only and is not replaced.
_PATTERNS = [
    (
        "secret",
        rf"""{_SECRET_LABELS}["']? {{0,3}}[=:] {{0,3}}["']?\K(?=[^\s"']{{6}})[^\s"']*[\p{{L}}\d]""",
    ),
    ("email", r"\b\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){0,8}[\w-]{1,63}(?=\.\p{L}{2,})"),
    (
        "secret",
        r"\b(?:(?:AKIA|ASIA)\K[A-Z0-9]{16}|gh[oprsu]_\K[A-Za-z0-9]{36}|(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,})\b",
    ),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ("ipv4", rf"(?<!\w|\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\w|\.\d)"),
    (
        "ipv6",
        r"(?<![\w:])[0-9a-fA-F]{3,4}(?::[0-9a-fA-F]{0,4}){1,6}:[0-9a-fA-F]{1,4}(?![\w:])",
    ),
    ("ssn", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    ("phone", r"(?:\([0-9]{3}\)[^\w\n]{0,4}|\b[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}\b"),
    ("card", _LONG_NUMBER_PATTERN),
    (
        "phone",
        r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})\K\(?[0-9](?:\)?[ .-]?[0-9]){6,12}\b",
    ),
    ("account", _LONG_NUMBER_PATTERN),
    (
        "street",
        rf"(?<!\w|\d[.,])[1-9][0-9]{{0,4}}[A-Za-z]? {_STREET_NAME_PATTERN}(?= (?:{_STREET_WORD_PATTERNS['after']})\b)",
    ),
    (
        "street",
        rf"\b(?i:{_STREET_WORD_PATTERNS['before']}) \K{_STREET_NAME_PATTERN},? [1-9][0-9]{{0,3}}\b",
    ),
]
_COMPILED_PATTERNS = [(kind, regex.compile(pattern)) for kind, pattern in _PATTERNS]

_GENDER_BY_NAME = {
    name.lower(): gender
    for (_, gender), names in GIVEN_NAMES.items()
    for name in names.split()
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}
_NAME_PATTERN = r"(?=[\p{Latin}\p{Cyrillic}\p{Greek}])(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*\b"
_GIVEN_NAME_PATTERN = "|".join(name.title() for name in _GENDER_BY_NAME)
_TITLE_PATTERN = "|".join(_GENDER_BY_TITLE)
_INTRODUCTION_PATTERN = f"(?i:{'|'.join(INTRODUCTIONS)})"
_PERSON_RE = regex.compile(
    rf"\b(?:(?P<title>{_TITLE_PATTERN})\.? )+(?P<name>{_NAME_PATTERN})(?: (?P<name>{_NAME_PATTERN})){{0,2}}"
    rf"|\b(?:(?P<name>{_GIVEN_NAME_PATTERN}) )+(?:\p{{Lu}}\. )?(?P<name>{_NAME_PATTERN})"
    rf"|\b{_INTRODUCTION_PATTERN} (?!(?:{_TITLE_PATTERN})\b)(?P<name>{_NAME_PATTERN})(?: (?P<name>{_NAME_PATTERN})){{1,3}}"
)
_WORD_RE = regex.compile(r"(?:\p{Lu}['’])?\p{L}+(?:-\p{Lu}\p{L}+)*")

# RE2 prefilters that Arrow applies to whole batches. A text with no match has no value or person mention, respectively.
VALUE_PREFILTER_PATTERN = rf"""[0-9@:]|AKIA|ASIA|gh[oprsu]_|{_SECRET_LABELS}"""
PERSON_PREFILTER_PATTERN = (
    rf"(?:{_GIVEN_NAME_PATTERN}|{_TITLE_PATTERN}|{_INTRODUCTION_PATTERN})\.? \p{{Lu}}"
)


class Mention(NamedTuple):
    """A detected entity and its character span. ``value`` is normalized, so it is the same across formats."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = "unknown"


def find_mentions(
    text: str, include_values: bool = True, include_persons: bool = True
) -> list[Mention]:
    """Return the PII mentions in ``text``, sorted by position.

    Matches are masked before the next pattern runs, so a match cannot overlap an adjacent value.
    """
    mentions = []
    for kind, pattern in _COMPILED_PATTERNS if include_values else ():
        if new_mentions := list(_find_value_mentions(kind, pattern, text)):
            mentions += new_mentions
            text = _mask_mentions(text, new_mentions)
    return sorted(
        [*mentions, *(_find_person_mentions(text) if include_persons else ())]
    )


def get_script(char: str) -> str:
    """Return the first word of a character's Unicode name, such as ``latin``, ``cyrillic`` or ``digit``."""
    return unicodedata.name(char, "").partition(" ")[0].lower()


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_value_mentions(
    kind: str, pattern: "regex.Pattern", text: str
) -> Iterator[Mention]:
    """Yield valid matches. An invalid match may include adjacent words, so its substrings are tried too."""
    position = 0
    while match := pattern.search(text, position):
        start, candidate = match.start(), match[0]
        while candidate and not _is_valid(kind, _normalize_value(kind, candidate)):
            prefix = candidate.rpartition(" ")[0]
            candidate = prefix if pattern.fullmatch(prefix) else ""
        if candidate:
            yield Mention(
                start, start + len(candidate), kind, _normalize_value(kind, candidate)
            )
        position = start + max(1, len(candidate))


def _normalize_value(kind: str, raw_value: str) -> str:
    if kind in NUMBER_KINDS:
        return "".join(filter(str.isalnum, raw_value))
    return raw_value if kind == "secret" else raw_value.lower()


def _is_valid(kind: str, value: str) -> bool:
    if kind == "card":
        return luhn_remainder(value) == 0
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return kind != "iban" or iban_remainder(value) == 1


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    """Replace each character of the mentions with a newline, which no pattern matches across."""
    parts, position = [], 0
    for mention in mentions:
        parts += [text[position : mention.start], "\n" * (mention.end - mention.start)]
        position = mention.end
    return "".join([*parts, text[position:]])


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Detect full, titled or introduced names and yield every capitalized occurrence of their parts, even standalone."""
    name_parts: dict[str, tuple[str, str]] = {}
    for match in _PERSON_RE.finditer(text):
        *given_names, surname = (name.lower() for name in match.captures("name"))
        inferred_gender = min(
            (_GENDER_BY_TITLE[title] for title in match.captures("title")),
            default="unknown",
        )
        if inferred_gender == "unknown":
            inferred_gender = _infer_surname_gender(surname)
        for name in given_names:
            name_parts.setdefault(
                name, ("given_name", _GENDER_BY_NAME.get(name, inferred_gender))
            )
        name_parts.setdefault(surname, ("surname", _infer_surname_gender(surname)))
    for word in _WORD_RE.finditer(text) if name_parts else ():
        if word[0][0].isupper() and (name := word[0].lower()) in name_parts:
            kind, gender = name_parts[name]
            yield Mention(*word.span(), kind, name, gender)


def _infer_surname_gender(surname: str) -> str:
    if (suffixes := FEMALE_SURNAME_ENDINGS.get(get_script(surname[0]))) is None:
        return "unknown"
    return "female" if surname.endswith(suffixes) else "male"
