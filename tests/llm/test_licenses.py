"""Tests for license detection: exact name matches, fuzzy matches and match spans."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.licenses import NOTICES, Notice, NoticeFinder, scan_licenses
from rollbook.llm.queries import license_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    run_reference_sql,
    generate_text,
)
from tests.staged import to_multiset, values

LICENSE_PHRASE = "permission is hereby granted"
EDITS = st.tuples(st.integers(0, 35), st.integers(0, 1), st.text("xe ", max_size=1))


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(prev_row[i] + (char != text_char), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return min(row)


def test_exact_license_names_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT License mit-license; Apache\nLICENSE",
        "Submit license, mit licensed, mit license, émit license, MİT LİCENSE",
        "general general public license",
        f"{generate_text(200_000, 1)} (GNU General_Public License)",
    ]
    corpus = write_corpus(tmp_path, enumerate(texts))
    rows = license_scan(spark, corpus).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        run_reference_sql(corpus, "license_names")
    )
    assert sorted(row.n_base for row in rows if row.n_base) == [1, 1, 3]
    assert all(
        row.score == bool(row.n_base) and row.labels == row.base_labels for row in rows
    )


def test_fuzzy_match_reports_edit_distance_and_span():
    # The misspellings are synthetic test data.
    text = "Ünd so: ALL RIGTS -- reserved! Under the Apachi Licence, too."
    notices = NoticeFinder(NOTICES).scan(text)["notices"]
    matches = [
        (n["label"], n["edits"], n["first_word"], text[n["start"] : n["end"]])
        for n in notices
    ]
    assert matches == [
        ("proprietary", 1, 2, "ALL RIGTS -- reserved"),
        ("apache", 2, 5, "Under the Apachi Licence"),
    ]


def test_misspelled_names_are_labelled_but_not_counted_as_exact_matches(
    spark, tmp_path
):
    # The misspellings are synthetic test data.
    cases = [
        ("Apache Licence 2.0", 0, "", "apache", 15 / 16, ["Apache Licence"]),
        ("The MIT Licence", 0, "", "mit", 12 / 13, ["MIT Licence"]),
        (
            "General Public Licence v3",
            0,
            "",
            "gpl",
            23 / 24,
            ["General Public Licence"],
        ),
        ("(Genral Public Licens)", 0, "", "gpl", 22 / 24, ["Genral Public Licens"]),
        (
            "Apach License MIT License",
            1,
            "mit",
            "apache,mit",
            1,
            ["Apach License", "MIT License"],
        ),
        ("Submit licence, permit license", 0, "", "", 0, []),
        ("A pit license, a kit license, a bit license", 0, "", "", 0, []),
    ]
    corpus = write_corpus(tmp_path, enumerate(case[0] for case in cases))
    rows = sorted(license_scan(spark, corpus).collect())
    for row, (text, *expected, score, spans) in zip(rows, cases, strict=True):
        assert [row.n_base, row.base_labels, row.labels] == expected
        assert row.score == pytest.approx(score)
        assert [
            text[span["start"] : span["end"]] for span in json.loads(row.spans)
        ] == spans


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(EDITS, max_size=5))
def test_seed_search_finds_all_matches_within_max_edit_distance(edits):
    text = f"so {LICENSE_PHRASE} to all"
    for pos, n_deleted, inserted in edits:
        text = text[:pos] + inserted + text[pos + n_deleted :]
    expected = substring_edit_distance(
        f" {LICENSE_PHRASE} ", f" {' '.join(text.split())} "
    )
    notices = NoticeFinder([Notice("mit", LICENSE_PHRASE, 3)]).scan(text)["notices"]
    assert [notice["edits"] for notice in notices] == (
        [expected] if expected <= 3 else []
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(EDITS, max_size=4))
def test_misspelled_names_match_brute_force_word_ngram_search(edits):
    name = "gnu public license"
    text = f"a {name} or {name}"
    for pos, n_deleted, inserted in edits:
        text = text[:pos] + inserted + text[pos + n_deleted :]
    words = text.split()
    ngrams = [" ".join(words[start : start + 3]) for start in range(len(words) - 2)]
    expected = [
        (start, edit_distance(ngram, name))
        for start, ngram in enumerate(ngrams)
        if words[start] == "gnu"
        and name not in ngram
        and edit_distance(ngram, name) <= 2
    ]
    notices = NoticeFinder([Notice("gpl", name, 2, misspelled=True)]).scan(text)[
        "notices"
    ]
    assert [(notice["first_word"], notice["edits"]) for notice in notices] == expected


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [(None, "MIT license"), (1, "cc by-nc"), (1, "cc by-nc"), (1, None)]
    scanned_df = scan_licenses(
        make_documents_df(spark, rows, notices="old", label="stays")
    )
    assert values(scanned_df, "doc_id", "notices.label AS found", "label") == [
        (None, ["mit"], "stays"),
        (1, [], "stays"),
        (1, ["cc-by-nc"], "stays"),
        (1, ["cc-by-nc"], "stays"),
    ]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_rejects_notice_too_short_for_max_edit_distance():
    with pytest.raises(ValueError, match="cannot allow"):
        NoticeFinder([Notice("bsd", "bsd", 2)])
