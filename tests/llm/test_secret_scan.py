"""All keys and passwords in these tests are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flagfall.llm import queries
from flagfall.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    mask_secrets,
    peak_entropy,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    read_stored_rows,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HIGH_ENTROPY_TOKEN = "q7Zp/3vKx9Lm+2RtYb8WcN4dHs6JfG1a"


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def entropy(text):
    return -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )


def test_pattern_spans_match_reference_regexes_on_random_text_and_edge_cases(spark):
    fragments = [
        *"==: \"'\n😀éxK",
        "token",
        "PassWD",
        "api_Key",
        "ſecret",
        "AKIA",
        "Q7XW2M4Z",
        "0a1b2c3d4e5f",
        "abc",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(3000)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(None, f"AKIA{'7' * 24} token=token = abcdef")] * 2,
        (1, "é secret: abcdef;" * 20_000),
    ]
    secrets_df = find_secrets(make_documents_df(spark, rows))
    pattern_spans = collect_multiset(
        secrets_df, "doc_id", "filter(spans, span -> span.kind NOT LIKE 'entropy%')"
    )
    assert pattern_spans == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_peak_entropy_matches_brute_force(spark, characters):
    rng, window = random.Random(1), characters.window
    keys = ["".join(rng.choices(characters.alphabet, k=window)) for _ in range(200)]
    texts = [
        *keys,
        "A" * 40,
        *(f"{'AB' * n}{keys[n]}{'C' * (30 - n)}" for n in range(30)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    peaks = [
        row[0]
        for row in docs_df.select(peak_entropy(col("text"), characters)).collect()
    ]
    expected = [
        max(
            entropy(text[offset : offset + window])
            for offset in range(len(text) - window + 1)
        )
        for text in texts
    ]
    assert peaks == pytest.approx(expected, abs=1e-9)
    assert sum(peak >= characters.min_bits for peak in peaks[:200]) >= 194


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    texts = [
        f"é {HIGH_ENTROPY_TOKEN}.",
        f"{'A' * 500}{HIGH_ENTROPY_TOKEN}{'_' * 500}",
        "3f2b8c1e-9d47-4a60-b5e2-7c0d1f8a6e94 AbstractSingletonProxyFactoryBeanMixup /usr/share/jukebox/fizzy-widgets",
        f"{'Ab1' * 20} 31415926535897932384626 {HIGH_ENTROPY_TOKEN}EXAMPLE",
        f"token={HIGH_ENTROPY_TOKEN}EXAMPLE",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    spans = [row.spans for row in find_secrets(docs_df).orderBy("doc_id").collect()]
    assert spans == [
        [("entropy_base64", 2, 34)],
        [("entropy_base64", 0, 1032)],
        [],
        [],
        [("assign", 0, 45)],
    ]
    assert all(row.spans for row in find_secrets(docs_df, allow_list=()).collect())


def test_detects_keys_shorter_than_window(spark):
    cases = [
        (f"é {HIGH_ENTROPY_TOKEN[:22]}==", (("entropy_base64", 2, 24),)),
        (f"Bearer {HIGH_ENTROPY_TOKEN[:20]}", (("entropy_base64", 7, 27),)),
        ("seed K5QW7ZT2MX4RJ3WN.", (("entropy_base32", 5, 21),)),
        ("key 9f3a7c1e5b08d2a4.", (("entropy_hex", 4, 20),)),
        (
            f"{'Ab1' * 7} {'A2' * 8} internationalisations ResponseHeaderFilter 3141592653589793",
            (),
        ),
    ]
    secrets_df = find_secrets(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert collect_multiset(secrets_df) == Counter(
        enumerate(spans for _, spans in cases)
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_short_random_keys_use_full_string_entropy_with_high_recall(spark, characters):
    rng = random.Random(2)
    lengths = range(characters.shortest, characters.window)
    keys = [
        "".join(rng.choices(characters.alphabet, k=length))
        for length in lengths
        for _ in range(500)
    ]
    score_columns = peak_entropy(col("text"), characters), characters.threshold(
        F.length("text")
    )
    scored_rows = (
        make_documents_df(spark, enumerate(keys)).select(*score_columns).collect()
    )
    assert [peak for peak, _ in scored_rows] == pytest.approx(
        list(map(entropy, keys)), abs=1e-9
    )
    detected_by_length = Counter(
        len(key)
        for key, (peak, threshold) in zip(keys, scored_rows)
        if peak >= threshold
    )
    assert min(detected_by_length[length] for length in lengths) >= 485


def test_masking_merges_overlapping_secrets_and_preserves_other_data(spark):
    cases = [
        (
            1,
            f"😀 é {HIGH_ENTROPY_TOKEN}\nand token={HIGH_ENTROPY_TOKEN} 😀",
            "😀 é [SECRET]\nand [SECRET] 😀",
        ),
        *[(None, HIGH_ENTROPY_TOKEN, "[SECRET]")] * 2,
        (2, "é secret: abcdef;" * 20_000, "é [SECRET];" * 20_000),
    ]
    masked_df = mask_secrets(
        make_documents_df(
            spark, EDGE_CASE_ROWS + [(doc_id, text) for doc_id, text, _ in cases]
        )
    )
    assert collect_multiset(masked_df) == collect_multiset(
        make_documents_df(
            spark, EDGE_CASE_ROWS + [(doc_id, text) for doc_id, _, text in cases]
        )
    )
    assert mask_secrets(make_documents_df(spark, [])).collect() == []


def test_secret_spans_match_reference_on_sample_without_python_udfs(
    spark, sample, capsys
):
    report_df = queries.secret_spans(spark, sample)
    expected = Counter()
    for doc_id, text in read_stored_rows(sample):
        spans = find_reference_spans(text)
        digest = sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(
                sum(span[0] == pattern[0] for span in spans)
                for pattern in REFERENCE_PATTERNS
            ),
            digest,
            not spans,
        ] += 1
    assert collect_multiset(report_df, "* EXCEPT (spans)", "spans = ''") == expected
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
