"""Tests for PII detection and pseudonymization. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re
from itertools import product

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, documents, sort_rows, stored
from tillsight.llm.pii import replace_pii
from tillsight.llm.pii_detection import GIVEN_NAMES, find_mentions, get_script
from tillsight.llm.pii_surrogates import (
    WIDEN_FROM_ATTEMPT,
    get_shape,
    match_format,
    generate_surrogate,
)
from tillsight.llm.queries import pseudonymized_texts

SECRET_KEY = b"made up for the test"
SAMPLES = [
    ("email", "Write to ", "Jo.Doe42@mail.example", ".org."),
    ("email", "...", "почта@пример", ".рф"),
    ("phone", "Call +1 ", "(212) 555-0147", "!!"),
    ("phone", "or +44 ", "20 7946 0958", ""),
    ("phone", "+1 ", "(212) 555-0147", ""),
    ("phone", "+1 ", "212-555-0147", " 24 hours a day"),
    ("phone", "", "212-555-0147", ""),
    ("ipv4", "from ", "203.0.113.77", "."),
    ("ipv4", "", "198.51.100.7", ""),
    ("ipv6", "from ", "2001:db8::8a2e:7334", " today"),
    ("card", "", "4111 1111 1111 1111", ""),
    ("street", "at ", "417B Old Quarry", " Road, Leeds"),
    ("street", "en la calle ", "Peña Alta, 12", "."),
    ("street", "улица ", "Лесная 7", ""),
    ("ssn", "SSN ", "078-05-1120", ""),
    ("iban", "to ", "GB82 WEST 1234 5698 7654 32", ""),
    ("iban", "", "BE68 5390 0754 7034", " BIC GKCC"),
    ("iban", "", "BE68539007547034", ""),
    ("secret", "passwd: ", "Not@for.real!77", ""),
    ("secret", "AKIA", "EXAMPLE234567890", ""),
    ("secret", 'token = "', "0123456789abcdef0123456789abcdef01234567", '"'),
    ("secret", "password=", "Not-4-Real-Use", ", he said"),
]


def get_character_classes(text: str) -> list[tuple]:
    return [
        (get_script(char), char.isupper()) if char.isalnum() else char for char in text
    ]


def replaced(spark, texts: list[str], secret: bytes = SECRET_KEY) -> list[list[str]]:
    """Run PII replacement and return the surrogate values inserted into each text."""
    rows = sorted(replace_pii(documents(spark, enumerate(texts)), secret).collect())
    return [[row.text[start:end] for _, start, end in row.replacements] for row in rows]


@pytest.mark.parametrize(("kind", "before", "value", "after"), SAMPLES)
def test_surrogate_preserves_entity_type_and_format(kind, before, value, after):
    (mention,) = find_mentions(before + value + after)
    assert mention[:3] == (len(before), len(before + value), kind)
    for attempt in range(WIDEN_FROM_ATTEMPT):
        surrogate = match_format(
            value, kind, generate_surrogate(kind, get_shape(mention), "digest", attempt)
        )
        assert surrogate != value and [
            detected[:3] for detected in find_mentions(before + surrogate + after)
        ] == [mention[:3]]
        assert get_character_classes(surrogate) == get_character_classes(
            value
        ) or re.fullmatch("[0-9a-f:]+", surrogate + value)


@pytest.mark.parametrize(
    "text",
    [
        "Version 1.2.3.4.5",
        "12:30:45 on 2024-01-05",
        "999.1.1.1",
        "Open License",
        "a @ b",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    "text",
    ["The Silk Road", "1.5 Long Street", "12 Red Streetcars", "my name is not known"],
)
def test_ignores_places_without_house_numbers_and_phrases_without_names(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize("gap", [" ", ", ", "\n"])
def test_detects_full_spans_of_adjacent_entities(gap):
    for pair in product(SAMPLES, repeat=2):
        text = gap.join(before + value + after for _, before, value, after in pair)
        detected = [
            (mention.kind, text[mention.start : mention.end])
            for mention in find_mentions(text)
        ]
        assert detected == [(kind, value) for kind, _, value, _ in pair], text


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = ["Maria Olsen met John Olsen. OLSEN thanked Maria.", "Mrs. Olsen"]
    texts += ["Ольга Петрова и Иван Сидоров", "Ελένη Παππά"]
    (maria, olsen, john, *later_mentions), with_title, russian, greek = replaced(
        spark, texts
    )
    assert later_mentions == [olsen, olsen.upper(), maria] and with_title == [
        olsen
    ] != ["Olsen"]
    given_names = {("latin", "female"): maria, ("latin", "male"): john}
    given_names |= {
        ("cyrillic", "female"): russian[0],
        ("cyrillic", "male"): russian[2],
    }
    assert all(
        name in GIVEN_NAMES[group].split() and name not in " ".join(texts)
        for group, name in given_names.items()
    )
    assert russian[1].endswith("а") and not russian[3].endswith("а")
    assert {get_script(letter) for name in greek for letter in name} == {"greek"}


def test_introduced_names_and_street_addresses_are_replaced_consistently_across_documents(
    spark,
):
    texts = [
        "My name is Zadie Okoro, of 9 Mill Lane. Ask for Zadie.",
        "my name is Dr Okoro",
        "To 9 Mill Lane",
    ]
    (zadie, okoro, street, later_mention), with_title, address, russian = replaced(
        spark, [*texts, "Меня зовут Зоя Орлова"]
    )
    assert zadie == later_mention != "Zadie" and with_title == [okoro] != ["Okoro"]
    assert address == [street] != ["9 Mill"] and get_character_classes(
        street
    ) == get_character_classes("9 Mill")
    assert len(russian) == 2 and all(name.endswith(("а", "я")) for name in russian)


def test_surrogates_are_consistent_across_formats_and_deterministic_per_key(spark):
    texts = ["(212) 555-0147 ab@example.com", "212-555-0147 AB@EXAMPLE.COM"]
    (phone, email), (other_phone, other_email) = first_run = replaced(spark, texts)
    assert (
        re.sub(r"\D", "", phone) == other_phone.replace("-", "")
        and email.upper() == other_email
    )
    assert (
        replaced(spark, texts[::-1])
        == first_run[::-1]
        != replaced(spark, texts[::-1], b"another key")
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_surrogates_are_unique_and_avoid_original_values_in_small_value_space(spark):
    # The input has 243 of the 6,561 addresses in this format, so some first-attempt surrogates will collide.
    originals = [
        f"{a}.{b}.{c}.1" for a in (1, 2, 3) for b in range(1, 10) for c in range(1, 10)
    ]
    *per_document, combined = replaced(spark, [*originals, " ".join(originals)])
    assert [address for (address,) in per_document] == combined
    assert len(set(combined)) == len(originals) and not set(combined) & set(originals)
    assert all(len(str(ipaddress.ip_address(address))) == 7 for address in combined)


def test_documents_without_pii_are_unchanged(spark):
    long_text = EDGE_CASE_DOCS[-1][1]
    rows = replace_pii(
        documents(spark, [*EDGE_CASE_DOCS, (None, f"{long_text} 203.0.113.77")]),
        SECRET_KEY,
    ).collect()
    assert sort_rows(row[:2] for row in rows if not row.replacements) == sort_rows(
        EDGE_CASE_DOCS
    )
    (changed_text,) = [row.text for row in rows if row.replacements]
    assert changed_text.startswith(long_text) and "203.0.113.77" not in changed_text


def test_replaces_all_pii_in_stored_documents(spark, data):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\d+\.\d+\.\d+\.\d+|555-\d{4}|\d{16}|AKIA\w{16}|[0-9a-f]{40}"
    )
    texts = {row.doc_id: row.text for row in pseudonymized_texts(spark, data).collect()}
    pii_values = {
        value for doc in stored(data) for value in pii_pattern.findall(doc["text"])
    }
    assert pii_values and not pii_values & {
        value for text in texts.values() for value in pii_pattern.findall(text)
    }
    assert all(
        texts[doc["doc_id"]] == doc["text"]
        for doc in stored(data)
        if not pii_pattern.search(doc["text"].lower())
    )
