"""Tests that pseudonymisation is format-preserving, consistent and reversible. All personal data is synthetic."""

import hashlib
import ipaddress
import re
import time
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import jobs
from rosterflow.llm.email_addresses import pseudonymise_address, find_address_spans
from rosterflow.llm.feistel import Feistel
from rosterflow.llm.pseudonyms import pseudonymise
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    numbered,
    edge_case_rows,
    sample_rows,
    with_clashing_columns,
)

CIPHER = Feistel(b"made-up key")
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "Ada.Lind+7@mail3.example.com": "email",
    "1990-04-12": "date",
    "12.04.1990": "date",
    "04/12/1990": "date",
}
INVALID = "4111111111111112 DE88370400440532013000 000-12-3456 192.0.2.300 1.2.3.4.5 2021-02-30 x4111111111111111 12345"


def pseudonymise_texts(spark, texts, cipher=CIPHER):
    return collect_tuples(
        pseudonymise(numbered(spark, texts), cipher).orderBy("doc_id"), "text", "spans"
    )


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@given(st.integers(1, 300), st.text(max_size=3))
def test_feistel_is_invertible_permutation_for_any_domain_size(size, tweak):
    encrypted = [CIPHER.number(value, size, tweak) for value in range(size)]
    assert (
        sorted(encrypted)
        == [CIPHER.inverse().number(value, size, tweak) for value in encrypted]
        == list(range(size))
    )


def test_valid_identifiers_preserve_format_and_round_trip(spark):
    texts = [f"😀 ({value})." for value in VALID_IDENTIFIERS]
    actual = pseudonymise_texts(spark, texts)
    for (text, spans), original, (value, kind) in zip(
        actual, texts, VALID_IDENTIFIERS.items()
    ):
        assert (
            text != original
            and shape(text) == shape(original)
            and spans == ((kind, 3, 3 + len(value)),)
        )
    assert [
        text
        for text, _ in pseudonymise_texts(
            spark, [text for text, _ in actual], CIPHER.inverse()
        )
    ] == texts


def test_feistel_matches_ten_round_cycle_walking_reference():
    def reference_encrypt(value):
        left, right = divmod(value, 32)
        for step in range(10):
            mask = hashlib.blake2b(
                f"tweak:1000:{step}:{right}".encode(),
                key=hashlib.blake2b(CIPHER.key).digest(),
            )
            left, right = right, (left + int.from_bytes(mask.digest())) % 32
        return (
            encrypted
            if (encrypted := left * 32 + right) < 1000
            else reference_encrypt(encrypted)
        )

    assert [CIPHER.number(value, 1000, "tweak") for value in range(1000)] == [
        reference_encrypt(value) for value in range(1000)
    ]


MULTILINGUAL_NAMES = [
    "иванПетров",
    "łukaszŽß",
    "o'brien",
    "Ελένης",
    "محمد",
    "שרה",
    "अनिल",
    "สมชาย",
    "王伟𠮷",
    "さくらユキ",
    "민준",
    "İıÿ",
]


@settings(deadline=None)
@given(
    st.sampled_from(MULTILINGUAL_NAMES).flatmap(
        lambda alphabet: st.text(alphabet, min_size=1, max_size=120)
    )
)
def test_email_letters_are_permuted_within_their_unicode_script(letters):
    address = f"7{letters}@пример.com"
    pseudonyms = [
        pseudonymise_address(address, Feistel(bytes([key]))) for key in range(12)
    ]
    for index, letter in enumerate(address.removesuffix(".com")):
        replacements = {pseudonym[index] for pseudonym in pseudonyms}
        assert (len(replacements) > 1) == (letter not in "'@")
        assert (
            letter == "İ"
            or len(
                {unicodedata.name(char).split()[0] for char in (letter, *replacements)}
            )
            == 1
        )
    assert (
        list(find_address_spans(f"<{address}>"))
        == list(find_address_spans(f"<{pseudonyms[0]}>"))
        == [(1, 1 + len(address))]
    )
    assert pseudonymise_address(pseudonyms[0], Feistel(b"\0").inverse()) == address


def test_replaces_emails_of_any_length_and_preserves_surrounding_text(spark):
    cases = [
        ("", f"john.smith.{'x' * 20_000}@example.com", ""),
        ("'", "bob@alpha.b.c.d.e.f.g.h.i.com", "'"),
        ("to: ", f"ada@{'label' * 20}.org", "."),
        ("请联系", "john@example.com", "谢谢"),
        ("", "иван@пример.рф", ""),
    ]
    actual = pseudonymise_texts(spark, map("".join, cases))
    for (prefix, value, suffix), (text, spans) in zip(cases, actual):
        assert spans == (("email", len(prefix), len(prefix + value)),)
        assert (
            text.startswith(prefix)
            and text.endswith(suffix)
            and not re.search("john|xxxxxx|alpha|label|иван", text)
        )
    assert [
        row[0]
        for row in pseudonymise_texts(
            spark, [row[0] for row in actual], CIPHER.inverse()
        )
    ] == [*map("".join, cases)]
    assert list(find_address_spans("a@b.com+c@d.org")) == [(0, 7), (8, 15)]


@pytest.mark.parametrize(
    ("place", "piece"), [("{}@", "a."), ("@{}", "a."), ("{}", "a@"), ("{}@a.bc", ".")]
)
def test_email_detection_runs_in_linear_time(place, piece):
    text = place.format(piece * 200_000)
    start_time = time.process_time()
    assert not list(find_address_spans(text)) and time.process_time() - start_time < 5


def test_date_and_ipv6_pseudonyms_are_consistent_across_formats(spark):
    date_formats = [
        "{0:%b} {0.day}, {0.year}",
        "{0.day}. {0:%B %Y}",
        "{0.day}-{0:%b-%Y}",
        "{0:%Y-%m-%d}",
    ]
    for original in (date(1990, 1, 5), date(1853, 4, 22), date(1492, 10, 12)):
        texts = [
            f"{original.year}-{original.month}-{original.day}",
            *(fmt.format(original) for fmt in date_formats),
        ]
        first, *others = (text for text, _ in pseudonymise_texts(spark, texts))
        assert (pseudonym := date.fromisoformat(first)) != original and others == [
            fmt.format(pseudonym) for fmt in date_formats
        ]

    texts = [
        "2001:db8::8a2e:370:7334",
        "2001:0DB8:0000:0000:0000:8A2E:0370:7334",
        "3rd of June 1990",
        "face::add",
    ]
    compressed, expanded, long_date, non_identifier = (
        text for text, _ in pseudonymise_texts(spark, texts)
    )
    assert (
        ipaddress.ip_address(compressed)
        == ipaddress.ip_address(expanded)
        != ipaddress.ip_address(texts[0])
    )
    assert long_date != texts[2] and non_identifier == texts[3]
    assert [
        text
        for text, _ in pseudonymise_texts(
            spark, [compressed, expanded, long_date], CIPHER.inverse()
        )
    ] == texts[:3]


def test_invalid_identifiers_are_unchanged(spark):
    assert pseudonymise_texts(spark, [INVALID]) == [(INVALID, ())]


def test_detects_identifiers_adjacent_to_other_numbers(spark):
    cases = [
        ("in 2024 ", "4111 1111 1111 1111", ""),
        ("", "BE68 5390 0754 7034", " 250 EUR"),
        ("", "BE68539007547034", " RENT 2024"),
    ]
    standalone = pseudonymise_texts(spark, [value for _, value, _ in cases])
    in_context = pseudonymise_texts(spark, map("".join, cases))
    for (prefix, value, suffix), (pseudonym, _), (text, _) in zip(
        cases, standalone, in_context
    ):
        assert pseudonym != value and text == prefix + pseudonym + suffix


def test_pseudonyms_are_consistent_across_formats_and_differ_by_key(spark):
    texts = [
        "4111111111111111, +1 202-555-0143, 1990-04-12T10:00",
        "4111-1111-1111-1111, (202) 555-0143, April 12, 1990",
    ]
    first, second = (
        re.sub("[^0-9,]", "", text).split(",")
        for text, _ in pseudonymise_texts(spark, texts)
    )
    assert first[0] == second[0] and first[1] == "1" + second[1]
    assert (first[2][:4], int(first[2][6:8])) == (second[3], int(second[2]))
    assert pseudonymise_texts(spark, texts, Feistel(b"another")) != pseudonymise_texts(
        spark, texts
    )


def test_sample_corpus_identifiers_are_replaced_and_round_trip(spark, data_root):
    session_with_key = spark.newSession()
    session_with_key.conf.set(jobs.PSEUDONYM_SECRET, CIPHER.key.decode())
    rows = sample_rows(data_root, "documents", "doc_id", "text")
    pseudonymised_df = jobs.pseudonymised_documents(
        session_with_key, data_root / "sf0.01"
    )

    def find_identifiers(documents):
        return set(
            re.findall(
                r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+",
                " ".join(text for _, text in documents),
            )
        )

    assert find_identifiers(rows) and find_identifiers(rows).isdisjoint(
        find_identifiers(collect_tuples(pseudonymised_df, "doc_id", "text"))
    )
    assert_same_rows(
        collect_tuples(
            pseudonymise(pseudonymised_df, CIPHER.inverse()), "doc_id", "text"
        ),
        rows,
    )


def test_job_warns_when_key_is_missing(spark, data_root):
    with pytest.warns(UserWarning, match="anybody can undo"):
        jobs.pseudonymised_documents(spark, data_root / "sf0.001")


def test_edge_case_rows(spark):
    rows = [*edge_case_rows(), (9, "1" * 100_000 + "a." * 100_000 + "@")]
    result_df = pseudonymise(
        with_clashing_columns(make_documents_df(spark, rows)), CIPHER
    )
    assert_same_rows(collect_tuples(result_df), [(*row[:2], ()) for row in rows])


def test_empty_input(spark):
    assert pseudonymise(make_documents_df(spark, []), CIPHER).isEmpty()
