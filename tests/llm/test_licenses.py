import random
import re

import pytest

from caudal.llm import queries
from caudal.llm.license_templates import TEMPLATES, LicenseTemplate
from caudal.llm.licenses import license_spans, scan_licenses
from tests.helpers import get_sample_folder, to_sorted_tuples
from tests.llm.corpora import make_documents_df, prose, read_rows, with_clashing_columns

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
MIT_GRANT_WORDS = re.findall(
    r"\w+",
    next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is")
    ),
)


def compute_expected_base(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (offset, label)
        for phrase, label in PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(offsets, default=None)
    last = max(offsets, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def collect_license_spans(spark, text, **kwargs):
    spans_df = license_spans(make_documents_df(spark, [(1, text)]), **kwargs)
    return to_sorted_tuples(spans_df.select("start", "end", "label", "score"))


def test_base_phrases_match_brute_force(cluster):
    rng = random.Random(4)
    words = [
        "MIT",
        "mit",
        "License",
        "license",
        "Apache",
        "general",
        "PUBLIC",
        "mité",
        "licenseK",
    ]
    separators = [" ", "\n", "-", "_", " (", "\x00", "\xa0", ""]
    rows = [
        (n, "".join(rng.choice(words) + rng.choice(separators) for _ in range(n)))
        for n in range(150)
    ]
    result_df = scan_licenses(make_documents_df(cluster, rows))
    assert to_sorted_tuples(result_df.select(BASE_COLUMNS)) == [
        compute_expected_base(*row) for row in rows
    ]


def test_merges_diagonals_shifted_by_insertions_and_deletions(spark):
    edited = [
        *MIT_GRANT_WORDS[:20],
        "dear",
        "old",
        "reader",
        *MIT_GRANT_WORDS[20:45],
        *MIT_GRANT_WORDS[49:70],
        "x",
        *MIT_GRANT_WORDS[71:],
    ]
    ((start, end, label, score),) = collect_license_spans(
        spark, f"{prose(30, 1)} {' '.join(edited)} {prose(9, 2)}"
    )
    assert (start, end, label) == (30, 30 + len(edited), "mit")
    assert score == (len(MIT_GRANT_WORDS) - 5) / len(MIT_GRANT_WORDS)


def test_consecutive_copies_produce_separate_spans(spark):
    n_words = len(MIT_GRANT_WORDS)
    assert collect_license_spans(spark, " ".join(MIT_GRANT_WORDS * 2)) == [
        (0, n_words, "mit", 1),
        (n_words, 2 * n_words, "mit", 1),
    ]


def test_reordered_or_partial_template_fails_verification(spark):
    swapped = sum(
        (
            MIT_GRANT_WORDS[i + 6 : i + 12] + MIT_GRANT_WORDS[i : i + 6]
            for i in range(0, 96, 12)
        ),
        [],
    )
    assert collect_license_spans(spark, " ".join(swapped)) == []
    assert collect_license_spans(spark, " ".join(MIT_GRANT_WORDS[:50])) == []
    assert (
        len(collect_license_spans(spark, " ".join(MIT_GRANT_WORDS[:50]), min_score=0.5))
        == 1
    )


def test_labels_include_base_and_additional_licenses(spark):
    text = "Under the GNU Lesser General Public License or CC BY-NC 4.0. All rights reserved."
    row = scan_licenses(make_documents_df(spark, [(1, text)])).first()
    assert (row.base_labels, row.labels) == (
        "gpl",
        "all-rights-reserved,cc-by-nc,gpl,lgpl",
    )


def test_allows_overlapping_matches_and_rejects_templates_without_words(spark):
    spans = collect_license_spans(
        spark, "la la la", templates=[LicenseTemplate("song", "La la", base=True)]
    )
    assert spans == [(0, 2, "song", 1), (1, 3, "song", 1)]
    with pytest.raises(ValueError, match="need words"):
        collect_license_spans(spark, "", templates=[LicenseTemplate("none", "...")])


def test_handles_edge_case_rows_empty_input_and_clashing_columns(spark):
    rows = [
        (None, "MIT license"),
        (1, None),
        (2, ""),
        (3, "Apache License"),
        (3, "Apache License"),
    ]
    rows += [(3, "no such thing"), (4, "word " * 300_000 + "general public license")]
    result_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, rows), "score", "labels")
    )
    assert to_sorted_tuples(result_df.select(BASE_COLUMNS)) == [
        compute_expected_base(*row) for row in rows
    ]
    assert (
        to_sorted_tuples(
            result_df.filter("n_base = 0").select("labels", "score", "spans")
        )
        == [("", 0, [])] * 3
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_report_base_columns_match_brute_force(spark):
    folder = get_sample_folder("sf0.01")
    expected = [
        compute_expected_base(row["doc_id"], row["text"])
        for row in read_rows(folder, "documents")
    ]
    assert to_sorted_tuples(
        queries.license_scan(spark, folder).select(BASE_COLUMNS)
    ) == sorted(expected)
