"""All keys, numbers, addresses and tokens in this module are synthetic test data or published examples."""

import ipaddress
import re
from collections import Counter
from datetime import date
from unicodedata import category

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_texts,
    with_conflicting_columns,
)
from wakeline.llm import queries
from wakeline.llm.feistel import Feistel
from wakeline.llm.pseudonyms import pseudonymize, restore, restore_spans, rewrite_text

KEY = b"a key for tests"

PLANTED_PII_PATTERN = (
    r"[\w.]+@\w+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|555-\d{4}|[0-9a-fA-F]{40}|AKIA\w{16}"
)

EXAMPLES = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "ssn",
    "+1 (017) 555-7713": "phone",
    "+44 20 7946 0958": "phone",
    "212-555-0100": "phone",
    "192.0.2.17": "ipv4",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "29/02/1984": "day_first_date",
    "Zoë.34@mail7.example.com": "email",
    "+33 1 23 45 67 89": "phone",
    "2001:db8::8a2e:370:7334": "ipv6",
    "FE80::1FF:FE23:4567:890A": "ipv6",
    "14 March 1984": "written_date",
    "Mar 04, 1984": "written_date",
    "3/4/1984": "written_date",
    "13/4/1984": "written_date",
    "3.11.1984": "written_date",
}


def pseudonymize_text(text: str, key: bytes = KEY) -> str:
    return rewrite_text(text, Feistel(key))[0]


def passes_luhn(card: str) -> bool:
    """Validate the Luhn checksum. Assumes an even number of digits."""
    return (
        sum(map(int, card[1::2] + "".join(str(2 * int(digit)) for digit in card[::2])))
        % 10
        == 0
    )


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_cipher_is_an_invertible_permutation(size):
    ciphertexts = [Feistel(KEY).permute(value, size, "test") for value in range(size)]
    assert [
        Feistel(KEY, inverse=True).permute(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ] == list(range(size))
    assert sorted(ciphertexts) == list(range(size))
    assert sum(value == ciphertext for value, ciphertext in enumerate(ciphertexts)) <= 5


@pytest.mark.parametrize(("value", "kind"), EXAMPLES.items())
def test_pseudonymization_preserves_format(value, kind):
    text, spans = rewrite_text(f"Née: {value}, then.", Feistel(KEY))
    assert spans == [(kind, 5, 5 + len(value))]
    assert text == f"Née: {pseudonymize_text(value)}, then."
    assert shape(pseudonymize_text(value)) == shape(value)
    assert (
        len({value, pseudonymize_text(value), pseudonymize_text(value, b"another key")})
        == 3
    )
    assert rewrite_text(pseudonymize_text(value), Feistel(KEY, inverse=True)) == (
        value,
        [(kind, 0, len(value))],
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-05-1120",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "4.0, 3.",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert rewrite_text(text, Feistel(KEY)) == (text, [])


@pytest.mark.parametrize(
    "text",
    [
        "30 February 1984",
        "0/4/1984",
        "1.13.1984",
        "May 1984",
        "face::add",
        "2024:10:00",
    ],
)
def test_date_and_ip_address_lookalikes_are_unchanged(text):
    assert rewrite_text(text, Feistel(KEY)) == (text, [])


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("", "BE68 5390 0754 7034", " EUR 100"),
        ("in 2024 ", "4111 1111 1111 1111", ""),
        ("", "4111 1111 1111 1111", " 1225"),
        ("", "2020-03-04", "T10:00:00Z"),
        ("source:", "2001:db8::1", ": refused"),
    ],
)
def test_adjacent_text_does_not_prevent_detection(before, value, after):
    assert (
        pseudonymize_text(before + value + after)
        == before + pseudonymize_text(value) + after
        != before + value + after
    )


@pytest.mark.parametrize("card", ["4111 1111 1111 1111", "2223 0031 2200 3222"])
def test_preceding_year_is_not_matched_as_part_of_card_number(card):
    for year in range(1900, 2100):
        pseudonymized = pseudonymize_text(f"{year} {card}")
        assert pseudonymized == f"{year} {pseudonymize_text(card)}"
        assert (
            rewrite_text(pseudonymized, Feistel(KEY, inverse=True))[0]
            == f"{year} {card}"
        )


@pytest.mark.parametrize("name", ["иван.петров", "Γιώργος", "山田太郎", "łążść"])
def test_pseudonymizes_non_ascii_email_addresses(name):
    pseudonymized = pseudonymize_text(f"{name}@example.com")
    assert name not in pseudonymized and list(map(category, pseudonymized)) == list(
        map(category, f"{name}@example.com")
    )
    assert (
        rewrite_text(pseudonymized, Feistel(KEY, inverse=True))[0]
        == f"{name}@example.com"
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dates(date(1900, 1, 1), date(2099, 12, 31)),
    st.ip_addresses(network="2001:db8::/32"),
)
def test_written_dates_and_ipv6_addresses_round_trip(day, address):
    numeric_dates = [
        f"{day.month}/{day.day}/{day.year}",
        f"{day.day}/{day.month}/{day.year}",
        f"{day.day}.{day:%m.%Y}",
    ]
    values = [
        *numeric_dates,
        f"{day.day} {day:%B %Y}",
        f"{day:%b %d, %Y}",
        str(address),
        address.exploded.upper(),
    ]
    pseudonymized, spans = rewrite_text("; ".join(values), Feistel(KEY))
    *_, compressed_ip, exploded_ip = pseudonymized.split("; ")
    assert len(spans) == len(values) and shape(pseudonymized) == shape(
        "; ".join(values)
    )
    assert ipaddress.ip_address(compressed_ip) == ipaddress.ip_address(exploded_ip)
    assert rewrite_text(pseudonymized, Feistel(KEY, inverse=True))[0] == "; ".join(
        values
    )


@pytest.mark.parametrize(
    ("label", "value"),
    [
        ("AKIA", "IOSFODNNEXAMPLES"),
        ("api_key: ", "0123abcdEXAMPLEsecret"),
        ("ghp_", "EXAMPLE" * 4),
    ],
)
def test_pseudonymizes_credentials_and_preserves_prefix(spark, label, value):
    (row,) = pseudonymize(make_documents_df(spark, [(1, label + value)]), KEY).collect()
    assert (
        row.text.startswith(label)
        and value not in row.text
        and shape(row.text) == shape(label + value)
    )


def test_pseudonyms_have_valid_check_digits_and_are_consistent_across_formats():
    card = pseudonymize_text("4111111111111111")
    assert passes_luhn(card)
    assert pseudonymize_text("4111-1111-1111-1111").replace("-", "") == card
    iban = pseudonymize_text("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert re.sub(
        r"\D", "", pseudonymize_text("+1 (212) 555-0100")
    ) == "1" + pseudonymize_text("212-555-0100").replace("-", "")
    assert pseudonymize_text("Ann@Example.com").lower() == pseudonymize_text(
        "ann@example.com"
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dates(date(1900, 1, 1), date(2099, 12, 31)),
    st.ip_addresses(v=4),
    st.integers(0, 10**16 - 1),
)
def test_dates_ipv4_addresses_and_numbers_round_trip(day, address, number):
    text = f'{day} {day:%m/%d/%Y} {address} {day:%d/%m/%Y} {number:016} token = "{number:040x}"'
    iso_date, us_date, pseudonymized_ip, *_ = pseudonymize_text(text).split()
    assert f"{date.fromisoformat(iso_date):%m/%d/%Y}" == us_date
    assert ipaddress.ip_address(pseudonymized_ip)
    assert rewrite_text(pseudonymize_text(text), Feistel(KEY, inverse=True))[0] == text


def test_rows_and_columns_pass_through_and_can_be_restored(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "9" * 50_000, "a@" * 20_000]),
        *[(None, " ".join(EXAMPLES))] * 2,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pseudonymized_df = pseudonymize(docs_df, KEY)
    assert pseudonymized_df.columns == [*docs_df.columns, "pii_spans"]
    assert [len(row.pii_spans) for row in pseudonymized_df.collect()] == [0] * (
        len(rows) - 2
    ) + [len(EXAMPLES)] * 2
    assert Counter(
        restore(pseudonymized_df, KEY).drop("pii_spans").collect()
    ) == Counter(docs_df.collect())
    assert pseudonymize(make_documents_df(spark, []), KEY).collect() == []


def test_restore_spans_recovers_values_that_redetection_would_misparse(spark):
    prefixed_cards = [f"{number} 4111 1111 1111 1111" for number in range(5000, 5100)]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, enumerate([*prefixed_cards, *EDGE_CASE_TEXTS, " 🙂 ".join(EXAMPLES)])
        )
    )
    pseudonymized_df = pseudonymize(docs_df, KEY)
    original_rows = Counter(docs_df.collect())
    assert (
        Counter(restore_spans(pseudonymized_df, KEY).drop("pii_spans").collect())
        == original_rows
    )
    assert restore_spans(pseudonymized_df.limit(0), KEY).collect() == []


@pytest.mark.parametrize("operator", [pseudonymize, restore, restore_spans])
def test_rejects_empty_key(spark, operator):
    with pytest.raises(ValueError, match="key"):
        operator(make_documents_df(spark, []), b"")


def test_query_pseudonymizes_all_pii_and_preserves_other_text(
    spark, configure, small_data
):
    configure({queries.PSEUDONYM_KEY_SETTING: KEY.decode()})
    texts, pii_count = read_texts(small_data), 0
    for row in queries.pii_pseudonyms(spark, small_data).collect():
        candidates = re.findall(PLANTED_PII_PATTERN, texts[row.doc_id])
        pii_values = [
            value for value in candidates if not value.isdigit() or passes_luhn(value)
        ]
        pii_count += len(pii_values)
        assert row.text == pseudonymize_text(texts[row.doc_id])
        assert row.n_replaced == len(pii_values)
        assert all((value in row.text) != (value in pii_values) for value in candidates)
    assert pii_count


@pytest.mark.parametrize(
    ("prefix", "kind"), [("token=", "secret"), ("ghp_", "access_token")]
)
@pytest.mark.parametrize(("piece", "times"), [("aZ9", 171), ("made-Up7", 700)])
def test_long_secrets_are_fully_replaced_and_restored(prefix, kind, piece, times):
    # These tokens are synthetic test data.
    text = prefix + piece * times
    pseudonymized, spans = rewrite_text(text, Feistel(KEY))
    assert spans == [(kind, len(prefix), len(text))]
    assert len(pseudonymized) == len(text) and piece * 3 not in pseudonymized
    assert rewrite_text(pseudonymized, Feistel(KEY, inverse=True))[0] == text
