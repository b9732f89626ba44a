"""Tests for patience alignment against brute force, and for license scanning on synthetic documents."""

from itertools import combinations, pairwise, product

from hypothesis import given, settings
from hypothesis import strategies as st

from songshelf.llm import licenses, patience, queries
from songshelf.llm.license_texts import TEMPLATES, LicenseTemplate
from tests.helpers import physical_plan, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    run_sql,
)

WORDS = st.lists(st.sampled_from("abcdefgh"), max_size=14)


def plain(template: LicenseTemplate) -> str:
    return template.text.replace("{", "").replace("}", "")


def found_in(spark, *texts: str, **options) -> list[list[tuple]]:
    scanned = rows(
        licenses.scan(documents(spark, texts), **options), "doc_id", "matches"
    )
    return [
        [
            (match["license"], texts[i][match["start"] : match["end"]])
            for match in matches
        ]
        for i, matches in scanned
    ]


def align(text, template):
    return patience.align(text, template, range(len(text)), range(len(template)))


@settings(database=None, derandomize=True, deadline=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(permutation):
    max_length = max(
        size
        for size in range(9)
        for seq in combinations(permutation, size)
        if list(seq) == sorted(seq)
    )
    subsequence = patience.longest_increasing_subsequence(list(enumerate(permutation)))
    assert len(subsequence) == max_length and all(
        a < c and b < d for (a, b), (c, d) in pairwise(subsequence)
    )


@settings(database=None, derandomize=True, deadline=None)
@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    text = "x the q cat r the s mat y".split()
    template = "z the cat the mat w".split()
    assert align(text, template) == [(1, 1), (3, 2), (5, 3), (7, 4)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{random_text(30, seed=0)} {plain(template)}. {random_text(30, seed=1)}"
        for template in TEMPLATES
    ]
    assert [[name for name, _ in matches] for matches in found_in(spark, *texts)] == [
        [t.license] for t in TEMPLATES
    ]


def test_detects_edited_wrapped_and_repeated_notices_but_not_scattered_words(spark):
    edited = (
        plain(TEMPLATES[0])
        .replace("this software", "the Éclair toolkit")
        .replace("sublicense, ", "")
        .upper()
    )
    edited = edited.replace("\n", "\n * ").rstrip(".")
    scattered = f" {random_text(9, seed=0)} ".join(plain(TEMPLATES[0]).split())
    assert found_in(
        spark,
        f"𝄞 /* {edited} */",
        LONG_TEXT + " All rights reserved." * 3,
        "“Released under the terms of the MIT license”",
        scattered,
        "She studied at MIT, under the elms, and lost her license. We reserved all rights of way.",
        "Released under the Elm License.",
    ) == [
        [("MIT", edited)],
        [("All-Rights-Reserved", "All rights reserved")] * 3,
        [("MIT", "Released under the terms of the MIT license")],
        [],
        [],
        [],
    ]


def scan_licenses(spark, *texts: str) -> list[tuple]:
    return [
        row[1:]
        for row in rows(
            licenses.scan(documents(spark, texts)), "doc_id", "license", "category"
        )
    ]


def test_categorizes_creative_commons_licenses_in_all_notice_formats(spark):
    variants = [
        ("BY", "Attribution", "permissive"),
        ("BY-SA", "Attribution-Share Alike", "copyleft"),
        ("BY-ND", "Attribution-NoDerivs", "no_derivatives"),
        ("BY-NC", "Attribution Non-Commercial", "non_commercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
        (
            "BY-NC-ND",
            "Attribution - Noncommercial - No Derivative Works",
            "non_commercial",
        ),
    ]
    notice_formats = [
        "This work is licensed under a Creative Commons {name} {version} International License.",
        "Photo by the harbor office (CC {code} {version})",
        "// SPDX-License-Identifier: CC-{code}-{version}",
    ]
    cases = {
        notice.format(code=code, name=name, version=version): (
            f"CC-{code}-{version}",
            category,
        )
        for (code, name, category), version, notice in product(
            variants, ["2.0", "3.0", "4.0"], notice_formats
        )
    }
    assert scan_licenses(spark, *cases) == list(cases.values())


def test_detected_license_is_never_more_permissive_than_stated(spark):
    cases = {
        "Licensed under a Creative Commons Attribution-Research-Only 4.0 License": None,
        "Shared as CC BY-SA-NC.": "CC-BY-NC-SA",
        "This code is not licensed under the MIT License.": None,
        "It isn’t being released under the Apache License, Version 2.0": None,
        "It is not mine. Released under the MIT License.": "MIT",
        "Do not copy under any pretext: all rights reserved": "All-Rights-Reserved",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "# SPDX-License-Identifier: MIT AND AGPL-3.0-or-later": "AGPL-3.0",
    }
    assert [name for name, _ in scan_licenses(spark, *cases)] == list(cases.values())


def test_ties_resolve_to_first_template(spark):
    tied_templates = [
        LicenseTemplate(name, "reserved", "For {members} only")
        for name in ("first", "second")
    ]
    assert found_in(spark, "for members only", templates=tied_templates) == [
        [("first", "for members only")]
    ]


def test_supports_custom_non_latin_templates_and_reports_strictest_license(spark):
    templates = [LicenseTemplate("own", "reserved", "Все {права} защищены")]
    assert found_in(spark, "© ВСЕ ПРАВА ЗАЩИЩЕНЫ", templates=templates) == [
        [("own", "ВСЕ ПРАВА ЗАЩИЩЕНЫ")]
    ]
    mixed = documents(
        spark, ["Released under the MIT License. Photos licensed under CC BY-NC 4.0."]
    )
    assert rows(licenses.scan(mixed), "license", "category", "coverage") == [
        ("CC-BY-NC-4.0", "non_commercial", 1)
    ]


def test_scan_flags_exactly_the_documents_with_notices(spark, data_dir):
    scanned = queries.scan_licenses(spark, data_dir)
    assert "Exchange" not in physical_plan(scanned)
    notices = (
        "regexp_extract_all(text, '(?i)(licensed|released) under|rights reserved')"
    )
    assert rows(scanned, "doc_id", "n_notices") == run_sql(
        f"SELECT doc_id, len({notices}) FROM documents", data_dir
    )
    strictest = """CASE WHEN text ILIKE '%rights reserved%' THEN 'All-Rights-Reserved'
        WHEN text ILIKE '%CC BY-NC 4.0%' THEN 'CC-BY-NC-4.0' WHEN text ILIKE '%GNU General%' THEN 'GPL-3.0'
        WHEN text ILIKE '%MIT License%' THEN 'MIT' WHEN text ILIKE '%Apache License%' THEN 'Apache-2.0' END"""
    assert rows(scanned, "doc_id", "license") == run_sql(
        f"SELECT doc_id, {strictest} FROM documents", data_dir
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned = licenses.scan(edge_case_documents(spark))
    assert rows(scanned, "license", "coverage", "matches") == [(None, 0, [])] * len(
        EDGE_CASE_ROWS
    )
    assert licenses.scan(documents(spark, [])).isEmpty()
