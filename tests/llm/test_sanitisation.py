"""All names, addresses and numbers in these tests are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from flagfall.llm import queries
from flagfall.llm.personal_data import PII_KINDS, ProtectedNames, find_identifiers
from flagfall.llm.sanitisation import DisclosureConfig, mask_personal_data, sanitise
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    read_stored_rows,
)


def identifiers_by_plain_patterns(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(match):
        return (
            sum(
                sum(divmod(d * (1 + n % 2), 10))
                for n, d in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, patterns)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_find_identifiers_matches_reference_regexes_on_random_text():
    fragments = [
        *"0189..  -+@_(aé😀٣",
        "255",
        "256",
        "1.2",
        "a@b.c",
        "0000",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    actual = list(map(find_identifiers, texts))
    assert actual == list(map(identifiers_by_plain_patterns, texts))
    assert {span.kind for spans in actual for span in spans} == set(PII_KINDS)


def test_find_identifiers_scans_long_runs_in_linear_time():
    text = f"{'a' * 500_000} @ {'7' * 500_000} {'0' * 5000}.1.2.3"
    assert find_identifiers(text) == [("ip", 1_000_004, len(text))]


@pytest.mark.parametrize(("alpha", "town"), [(1.5, "Fernby"), (3.0, "[REMOVED]")])
def test_terms_are_generalised_removed_or_kept_by_disclosure_risk(spark, alpha, town):
    # The email carries log2(64 / 4) = 4 bits. The name and occupation each disclose all 4, the town 2, and "har*" none.
    pii_rows = [
        (n, f"Write to Zorblat the harpist of Fernby at ZB@example.org note{n}")
        for n in range(4)
    ]
    clean_rows = [
        (n, f"write to the harbour of {'Fernby' if n < 16 else 'old'} at noon")
        for n in range(4, 64)
    ]
    result = (
        sanitise(
            make_documents_df(spark, pii_rows + clean_rows),
            DisclosureConfig(alpha=alpha),
        )
        .orderBy("doc_id")
        .collect()
    )
    sanitised_texts = [
        f"Write to [REMOVED] the har* of {town} at [EMAIL] note{n}" for n in range(4)
    ]
    assert [row.text for row in result] == sanitised_texts + [
        text for _, text in clean_rows
    ]
    assert result[0].spans[:2] + result[0].spans[-1:] == [
        ("term", 9, 16),
        ("term", 21, 28),
        ("email", 42, 56),
    ]


def test_risky_term_is_removed_both_near_and_far_from_identifier(spark):
    filler = " ".join(["and so on"] * 10)
    pii_rows = [
        (n, f"Zorblat at zb@example.org {filler} signed ZORBLAT note{n}")
        for n in range(3)
    ]
    clean_rows = [(n, f"at {filler} signed") for n in range(3, 40)]
    result = (
        sanitise(make_documents_df(spark, pii_rows + clean_rows))
        .orderBy("doc_id")
        .collect()
    )
    sanitised_texts = [
        f"[REMOVED] at [EMAIL] {filler} signed [REMOVED] note{n}" for n in range(3)
    ]
    assert [row.text for row in result] == sanitised_texts + [
        text for _, text in clean_rows
    ]
    assert result[0].spans == [("term", 0, 7), ("email", 11, 25), ("term", 133, 140)]


def test_risky_term_is_removed_even_if_never_near_identifier(spark):
    filler = " ".join(["and so on"] * 100)
    pii_rows = [(n, f"Zorblat {filler} zb@example.org note{n}") for n in range(3)]
    clean_rows = [(n, filler) for n in range(3, 40)]
    sanitised_rows = [(n, f"[REMOVED] {filler} [EMAIL] note{n}") for n in range(3)]
    assert collect_multiset(
        sanitise(make_documents_df(spark, pii_rows + clean_rows)), "doc_id", "text"
    ) == Counter(sanitised_rows + clean_rows)


def test_removed_terms_match_brute_force_document_cooccurrence(spark):
    rng, rows = random.Random(2), []
    for n in range(300):
        person_ids = rng.sample(range(40), rng.choice([0, 0, 0, 1, 2]))
        words = [f"w{int(100 * rng.random() ** 4)}" for _ in range(60)] + [
            f"n{rng.randrange(20)}"
        ]
        words += [f"person{p}@example.org" for p in person_ids] + [
            f"n{p}" for p in person_ids if rng.random() < 0.7
        ]
        rows.append((n, rng.sample(words, len(words))))
    rows += rows[:30]
    doc_freq = Counter(word for _, words in rows for word in set(words))

    def is_risky(address, term):
        shared_doc_ids = [n for n, words in rows if address in words and term in words]
        information_bits = math.log2(len(rows) / doc_freq[address])
        return (
            len(set(shared_doc_ids)) >= 2
            and information_bits + math.log2(len(shared_doc_ids) / doc_freq[term])
            >= information_bits / 1.5
        )

    def redact(words):
        risky_terms = {
            term
            for address in words
            if "@" in address
            for term in set(words)
            if is_risky(address, term)
        }
        return " ".join(
            "[EMAIL]" if "@" in word else "[REMOVED]" if word in risky_terms else word
            for word in words
        )

    expected = Counter((n, redact(words)) for n, words in rows)
    assert sum("[REMOVED]" in text for _, text in expected) > 30
    assert (
        collect_multiset(
            sanitise(
                make_documents_df(spark, [(n, " ".join(words)) for n, words in rows])
            ),
            "doc_id",
            "text",
        )
        == expected
    )


def test_sanitise_handles_edge_cases_overlapping_spans_and_duplicates(spark):
    pii_rows = [
        (None, "😀 +1 202.055.0.199 or 10.0.0.1@example.org!"),
        *[(1, "Zorblat pays 4111-1111-1111-1111")] * 5,
    ]
    expected = [
        (None, 4, "😀 [PHONE] or [EMAIL]!"),
        *[(1, 1, "Zorblat pays [CARD]")] * 5,
    ]
    actual = collect_multiset(
        sanitise(make_documents_df(spark, EDGE_CASE_ROWS + pii_rows)),
        "doc_id",
        "size(spans)",
        "text",
    )
    assert actual == Counter(
        [*expected, *((doc_id, 0, text or "") for doc_id, text in EDGE_CASE_ROWS)]
    )


def test_names_match_whole_words_ignoring_case_and_whitespace():
    names = ProtectedNames(["Ann Lee", "lee", "Ann Lee Roe", "", "?"])
    assert names.find("Joann Leeds, ANN\n Lee") == [("name", 13, 21), ("name", 18, 21)]
    assert names.find("") == ProtectedNames().find("Ann Lee") == []


def test_protected_name_and_correlated_terms_are_redacted(spark):
    spellings = ["Grey Fever", "grey  fever", "GREY-FEVER"]
    pii_rows = [
        (n, f"the ward gives zolvex for {spelling} note{n}")
        for n, spelling in enumerate(spellings)
    ]
    clean_rows = [(n, "the ward gives water for fever") for n in range(3, 40)]
    result_df = sanitise(
        make_documents_df(spark, pii_rows + clean_rows),
        DisclosureConfig(names=ProtectedNames(["grey fever"])),
    )
    sanitised_rows = [
        (n, f"the ward gives [REMOVED] for [NAME] note{n}") for n in range(3)
    ]
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        sanitised_rows + clean_rows
    )


def test_masking_preserves_all_rows_and_other_columns(spark):
    pii_rows = [
        (None, "at 10.0.0.1"),
        *[(1, "mail zb@example.org")] * 3,
        (1, "call +1 202 555 0199"),
    ]
    masked_rows = [(None, "at [IP]"), *[(1, "mail [EMAIL]")] * 3, (1, "call [PHONE]")]
    result_df = mask_personal_data(make_documents_df(spark, EDGE_CASE_ROWS + pii_rows))
    expected_df = make_documents_df(spark, EDGE_CASE_ROWS + masked_rows)
    assert result_df.dtypes == expected_df.dtypes and collect_multiset(
        result_df
    ) == collect_multiset(expected_df)


def test_personal_data_spans_match_reference_regexes_on_sample(spark, sample):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.personal_data_spans(spark, sample).collect()
    }
    for doc_id, text in read_stored_rows(sample):
        spans, row = identifiers_by_plain_patterns(text), rows_by_doc_id.pop(doc_id)
        serialised_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert set(serialised_spans.split(",")) <= set(row.spans.split(","))
    assert not rows_by_doc_id
