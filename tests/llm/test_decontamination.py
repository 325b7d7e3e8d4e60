import re
from collections import Counter

import pytest

from flagfall.llm import decontamination, queries
from flagfall.llm.decontamination import ContainmentConfig
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    mutate_text,
    items,
    generate_prose,
    read_stored_rows,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def build_brute_force_report(rows, benchmark):
    benchmark_shingles = [
        (item_id, item_shingles)
        for item_id, text in benchmark
        if (item_shingles := shingles(text))
    ]
    report = Counter()
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        matches = [
            (item_id, containment)
            for item_id, item_shingles in benchmark_shingles
            if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
            >= 0.75
        ]
        item_ids = tuple(sorted({item_id for item_id, _ in matches} - {None}))
        report[
            doc_id,
            bool(matches),
            max((containment for _, containment in matches), default=0.0),
            item_ids,
        ] += 1
    return report


@pytest.mark.parametrize("max_broadcast_shingles", [2_000_000, 0])
def test_report_matches_brute_force_across_item_sizes_and_overlaps(
    spark, max_broadcast_shingles
):
    benchmark = [
        (size, generate_prose(size, size))
        for size in (3, 5, 6, 8, 12, 20, 21, 36, 68, 300)
    ]
    excerpts = [
        " ".join(text.split()[: size - n_trimmed])
        for size, text in benchmark
        for n_trimmed in range(min(size, 80))
    ]
    excerpts += [
        mutate_text(text, 1, size).swapcase().replace(" ", " | ")
        for size, text in benchmark
    ]
    rows = [
        (n, f"{generate_prose(1000 + n, 50)} {excerpt}\n{generate_prose(2000 + n, 9)}")
        for n, excerpt in enumerate(excerpts)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (900, generate_prose(3, 3)),
        (None, generate_prose(8, 8)),
        *[(901, f"{generate_prose(0, 20_000)} {generate_prose(6, 6)}")] * 2,
    ]
    benchmark += [
        (1, None),
        (2, " ?! "),
        (None, generate_prose(9007, 24)),
        (8, generate_prose(8, 8)),
        (8, generate_prose(9008, 12)),
    ]

    config = ContainmentConfig(max_broadcast_shingles=max_broadcast_shingles)
    report = decontamination.build_contamination_report(
        make_documents_df(spark, rows), items(spark, benchmark), config
    )
    assert collect_multiset(report) == build_brute_force_report(rows, benchmark)


def test_shared_template_is_excluded_from_sketches_but_counts_towards_containment(
    spark,
):
    template = generate_prose(0, 12)
    benchmark = [(n, f"{template} {generate_prose(n, 24)}") for n in range(1, 200)] + [
        (200, template)
    ]
    index = decontamination.build_index(items(spark, benchmark), ContainmentConfig())
    template_shingles = set(index.filter("item_id = 200").first().shingles)
    assert len(template_shingles) == 8 and not any(
        template_shingles & set(item.sketch)
        for item in index.filter("item_id < 200").collect()
    )

    rows = [(n, f"{template} {generate_prose(1000 + n, 30)}") for n in range(50)]
    rows += [
        (50 + n_trimmed, " ".join(benchmark[n_trimmed][1].split()[: 36 - n_trimmed]))
        for n_trimmed in range(12)
    ]
    report = decontamination.build_contamination_report(
        make_documents_df(spark, rows), items(spark, benchmark)
    )
    assert collect_multiset(report) == build_brute_force_report(rows, benchmark)


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    clean_docs = decontamination.drop_contaminated(
        docs,
        items(spark, [(1, generate_prose(9006, 12)), (2, generate_prose(9008, 12))]),
    )
    assert collect_multiset(clean_docs) == collect_multiset(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS[:5], EDGE_CASE_ROWS[7], *EDGE_CASE_ROWS[9:]]
        )
    )
    assert collect_multiset(
        decontamination.drop_contaminated(docs, items(spark, []))
    ) == collect_multiset(docs)


def test_sample_report_matches_brute_force(spark, sample):
    expected = build_brute_force_report(
        read_stored_rows(sample), read_stored_rows(sample, "benchmark")
    )
    assert collect_multiset(queries.benchmark_leaks(spark, sample)) == expected
    assert any(contaminated for _, contaminated, _, _ in expected)
