"""Tests for license scanning. All license edits and surrounding sentences are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm.license_templates import TEMPLATES, Template
from tallyweave.llm.licenses import LicenseIndex, align_template, scan_licenses, winnow
from tallyweave.llm.queries import license_matches, read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import data_dir, get_executed_plan, rows_of

LICENSE_INDEX = LicenseIndex(TEMPLATES, min_coverage=0.75, band=16)


def find_license_matches(*texts):
    matches_per_text = LICENSE_INDEX.scan(pa.array(texts)).field("licenses").to_pylist()
    return [
        (match["license"], match["coverage"], text[match["start"] : match["end"]])
        for text, matches in zip(texts, matches_per_text)
        for match in matches
    ]


def strip_non_word_chars(text):
    return re.search(r"(?s)\w.*\w", text)[0]


def get_template_text(identifier, form):
    return next(
        template.text
        for template in TEMPLATES
        if (template.license, template.form) == (identifier, form)
    )


def reference_alignment_score(template, window):
    """Compute the local alignment score cell by cell, using the same band as ``align_template``."""
    band_width = len(window) - len(template)
    scores = {}
    for i, word in enumerate(template):
        for j in range(i, i + band_width + 1):
            diagonal = scores.get((i - 1, j - 1), 0) + (2 if window[j] == word else -1)
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    return max(scores.values())


def test_banded_alignment_matches_reference():
    rng = np.random.default_rng(5)
    template = rng.integers(0, 4, 12)
    windows = rng.integers(0, 5, (200, 18))
    assert align_template(template, windows)[0].tolist() == [
        reference_alignment_score(template, window) for window in windows
    ]


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert winnow(hashes, 4).tolist() == [3, 6, 8, 11, 15]


def test_every_template_matches_itself_with_correct_span():
    texts = [
        f"{generate_text(n, lang='ru')} 😀 {template.text} {generate_text(n, lang='de')}"
        for n, template in enumerate(TEMPLATES)
    ]
    assert find_license_matches(*texts) == [
        (template.license, 1.0, strip_non_word_chars(template.text))
        for template in TEMPLATES
    ]


def test_reflowed_and_edited_text_matches_with_correct_coverage():
    # These license edits are synthetic.
    words = TEMPLATES[0].text.replace("/", " ").upper().split()
    edited = " *\n * ".join(
        [
            *words[:20],
            "KINDLY",
            "NOTE",
            *words[20:40],
            "CHANGED",
            *words[41:60],
            *words[66:],
        ]
    )
    assert find_license_matches(f"{generate_text(1)} {edited} {generate_text(2)}") == [
        ("MIT", (len(words) - 7) / len(words), edited.rstrip("."))
    ]


def test_finds_all_consecutive_notices():
    matches = find_license_matches(
        "All rights reserved. ALL RIGHTS RESERVED! Licensed under CC-BY-NC 4.0; released under CC BY 4.0"
    )
    assert [match[0] for match in matches] == [
        *["LicenseRef-All-Rights-Reserved"] * 2,
        "CC-BY-NC-4.0",
        "CC-BY-4.0",
    ]


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("// SPDX-License-Identifier: GPL-2.0\n#include <stdio.h>", ["GPL-2.0-only"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1-or-later"]),
        ("# SPDX-License-Identifier: Zlib", []),
        (
            "Shared under a Creative Commons Attribution-NonCommercial 4.0 license.",
            ["CC-BY-NC-4.0"],
        ),
        ("Creative Commons Attribution 3.0 International License", ["CC-BY-3.0"]),
        (
            "Creative Commons Attribution Non-Commercial 4.0 International License",
            ["CC-BY-NC-4.0"],
        ),
        (
            "Creative Commons Attribution-NoDerivs 4.0 International License",
            ["CC-BY-ND-4.0"],
        ),
        (
            "a Creative Commons Attribution-Noncommercial-No Derivative Works 3.0 US License",
            ["CC-BY-NC-ND-3.0"],
        ),
        (
            "the Creative Commons Attribution Non-Commercial License, which permits",
            ["CC-BY-NC"],
        ),
        (
            "Attribution-NonCommercial 4.0 International (CC BY-NC 4.0)",
            ["CC-BY-NC-4.0"],
        ),
        (
            '<a href="https://creativecommons.org/licenses/by-nc-sa/2.5/">',
            ["CC-BY-NC-SA-2.5"],
        ),
        ("Licensed under CC BY 4.0 (NonCommercial)", []),
        ("The photos are not licensed under CC BY 4.0", []),
        ("Licensed under CC BY-NC 4.0, a non-commercial licence", ["CC-BY-NC-4.0"]),
        ("Released under the terms of the MIT License", ["MIT"]),
        (
            "Released under the MIT License for non-commercial use only",
            ["LicenseRef-Non-Commercial"],
        ),
        ("Free for commercial and non-commercial use", []),
        ("This work is not licensed under the MIT License", []),
        (
            "Licensed under the GNU General Public License, version 3 or later",
            ["GPL-3.0-or-later"],
        ),
        (
            "released under the GPLv2 or (at your option) any later version",
            ["GPL-2.0-or-later"],
        ),
        (
            "This library is licensed under the GNU General Public License, version 2. Later on",
            ["GPL-2.0-only"],
        ),
        ("Licensed under the GNU General Public License, version 2.7", []),
        ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        ("SPDX-License-Identifier: MIT-CMU", []),
        (
            "SPDX-License-Identifier: CC-BY-NC-4.0\nSPDX-License-Identifier: CC-BY-4.0",
            ["CC-BY-NC-4.0", "CC-BY-4.0"],
        ),
    ],
)
def test_resolves_spdx_tags_and_license_names(text, licenses):
    assert [match[0] for match in find_license_matches(text)] == licenses


@pytest.mark.parametrize(
    "kind, identifier",
    [("Affero", "AGPL-3.0-or-later"), ("Lesser", "LGPL-3.0-or-later")],
)
def test_gpl_variant_header_is_distinguished_from_gpl_even_without_its_template(
    kind, identifier
):
    header = (
        get_template_text("GPL-3.0-or-later", "header")
        .replace("GNU", f"GNU {kind}")
        .replace("program", "library", 2)
    )
    assert [(name, span) for name, _, span in find_license_matches(header)] == [
        (identifier, strip_non_word_chars(header))
    ]
    gpl_only_index = LicenseIndex(
        [template for template in TEMPLATES if template.license.startswith("GPL")],
        0.75,
        16,
    )
    assert gpl_only_index.scan(pa.array([header])).to_pylist() == [{"licenses": []}]


def test_permissive_license_with_non_commercial_edit_is_restricted():
    edited = get_template_text("MIT", "text").replace(
        "without restriction", "for non-commercial purposes"
    )
    assert [match[0] for match in find_license_matches(edited)] == [
        "LicenseRef-Non-Commercial"
    ]


def test_sentence_inserted_between_paragraphs_is_counted_and_can_invalidate_match():
    def scan_with_insertion(sentence):
        edited = get_template_text("MIT", "text").replace(
            "\nTHE SOFTWARE IS", f"{sentence}\nTHE SOFTWARE IS"
        )
        (matches,) = (
            LICENSE_INDEX.scan(pa.array([edited])).field("licenses").to_pylist()
        )
        return [(match["license"], match["n_added"]) for match in matches]

    assert scan_with_insertion("Please send a postcard.") == [("MIT", 4)]
    assert scan_with_insertion("The Software shall be used for Good, not Evil.") == [
        ("JSON", 0)
    ]
    assert scan_with_insertion("Only noncommercial projects qualify.") == []


def test_all_rights_reserved_directly_before_license_is_not_restrictive():
    line = "Copyright (c) Nobody. All rights reserved.\n"
    texts = [
        line,
        line + get_template_text("BSD-3-Clause", "text"),
        f"{line}{generate_text(1)} Released under the MIT License.",
    ]
    matches_per_text = LICENSE_INDEX.scan(pa.array(texts)).field("licenses").to_pylist()
    assert [
        [(match["category"], match["form"]) for match in matches]
        for matches in matches_per_text
    ] == [
        [("restricted", "notice")],
        [("formality", "notice"), ("permissive", "text")],
        [("restricted", "notice"), ("permissive", "notice")],
    ]


def test_banded_alignment_handles_large_deletion_and_insertion():
    words = re.findall(r"[^\W_]+", get_template_text("LGPL-2.1-only", "text"))
    edited = " ".join(
        [*words[:900], *words[1300:3000], generate_text(1, 700, "de"), *words[3000:]]
    )
    assert (
        find_license_matches(f"{edited}\n\n{edited}")
        == [("LGPL-2.1-only", (len(words) - 400) / len(words), edited)] * 2
    )


def apply_random_edits(words, edit, rng):
    """Insert three words (together or separately), or delete or replace an eighth of the words."""
    words = list(words)
    if edit.startswith("insert"):
        for insertion in (["zz"] * 3,) if edit == "insert together" else [["zz"]] * 3:
            position = rng.randrange(1, len(words))
            words[position:position] = insertion
        return words
    edit_positions = set(rng.sample(range(len(words)), max(1, len(words) // 8)))
    return [
        "zz" if i in edit_positions else word
        for i, word in enumerate(words)
        if edit == "replace" or i not in edit_positions
    ]


def recall_against_unbanded_alignment(edit):
    """Return the scan's (hits, total) over the edited templates that an unindexed, unbanded alignment matches."""
    rng, expected = random.Random(edit), []
    for template, encoded_template in zip(TEMPLATES, LICENSE_INDEX.wordings):
        words = re.findall(r"[^\W_]+", template.text.lower())
        edited_words = ["zz"] * 9 + apply_random_edits(words, edit, rng) + ["zz"] * 9
        word_to_id, padding = dict(zip(words, encoded_template.words.tolist())), [
            -1
        ] * len(words)
        window = np.array(
            [padding + [word_to_id.get(word, -1) for word in edited_words] + padding]
        )
        _, n_matched, start, end = (
            values[0] for values in align_template(encoded_template.words, window)
        )
        if n_matched >= 0.75 * len(words) and encoded_template.required <= set(
            window[0, start:end].tolist()
        ):
            expected.append((" ".join(edited_words), template.license))
    matches_per_text = (
        LICENSE_INDEX.scan(pa.array([text for text, _ in expected]))
        .field("licenses")
        .to_pylist()
    )
    hits = sum(
        any(match["license"] == name for match in matches)
        for (_, name), matches in zip(expected, matches_per_text)
    )
    return hits, len(expected)


@pytest.mark.parametrize(
    "edit", ["insert together", "insert apart", "delete", "replace"]
)
def test_winnowing_and_banded_alignment_have_high_recall(edit):
    hits, n_expected = recall_against_unbanded_alignment(edit)
    assert n_expected > 200 and hits >= 0.97 * n_expected


def test_ignores_lookalikes_fragments_and_cross_document_matches():
    assert not find_license_matches(
        "Released under the Acme License.",
        TEMPLATES[0].text[:200],
        "All rights",
        "reserved",
        "",
    )


def test_handles_edge_case_rows(awkward):
    scanned_df = scan_licenses(with_conflicting_columns(awkward))
    assert_conflicting_columns_preserved(scanned_df, "licenses")
    assert "Exchange" not in get_executed_plan(scanned_df)
    matched_df = scanned_df.filter("NOT size(licenses) <=> 0")
    assert rows_of(matched_df.select("doc_id", "licenses.license")) == [(107, ["MIT"])]


def test_long_text_returns_one_row_per_notice(spark, tmp_path):
    notice = "All rights\u00a0reserved"
    line = "é😀 All rights\u00a0reserved.\n"
    make_texts_df(spark, [line * 20_000]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    matches_df = license_matches(spark, str(tmp_path)).select(
        "span_start", "span_end", "matched_text"
    )
    starts = range(line.index(notice), 20_000 * len(line), len(line))
    assert sorted(map(tuple, matches_df.collect())) == [
        (start, start + len(notice), notice) for start in starts
    ]


def test_sample_documents_match_substring_search(spark):
    notices = {
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    documents = read_table(spark, data_dir("sf0.01"), "documents").collect()
    expected = {
        (row.doc_id, notices[notice], notice)
        for row in documents
        for notice in notices
        if notice in row.text
    }
    actual = license_matches(spark, data_dir("sf0.01")).collect()
    assert (
        expected
        and {
            (row.doc_id, row.license, row.matched_text)
            for row in actual
            if row.coverage == 1
        }
        == expected
    )
    assert {row.doc_id for row in actual} == {row.doc_id for row in documents}


@pytest.mark.parametrize(
    "templates",
    [[], [Template("x", "y", "too short")], [Template("x", "y", "a b c", "d")]],
)
def test_rejects_invalid_templates(templates):
    with pytest.raises(ValueError):
        LicenseIndex(templates, 0.75, 16)
