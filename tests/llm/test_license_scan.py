import re
from random import Random

import pytest

from rowsteward import settings
from rowsteward.llm.license_scan import find_licenses, plan_bands
from rowsteward.llm.license_templates import TEMPLATES, Template
from rowsteward.llm.queries import license_notices
from tests.llm.support import assert_no_python_udfs, make_corpus_df, prose
from tests.support import get_physical_plan, collect_sorted


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_bands_meet_target_miss_probability():
    for containment in (0.5, 0.8, 1.0):
        assert all(
            banding.miss_probability <= 1e-4
            for banding in plan_bands(TEMPLATES, containment, 1e-4)
        )
    with pytest.raises(ValueError, match="at least 3 words"):
        plan_bands([Template("X", "X", "reserved", "too short")], 0.8, 1e-4)


def test_every_template_is_detected_at_any_offset_and_disambiguated_within_family(
    spark,
):
    rng = Random(1)
    cases = [(template, offset) for template in TEMPLATES for offset in range(5)]
    texts = [
        f"{prose(rng, offset)}\n{template.text.upper()} {prose(rng, offset % 2 * 9)}"
        for template, offset in cases
    ]
    matches_df = find_licenses(make_corpus_df(spark, enumerate(texts)))
    expected = [
        (doc_id, template.license, template.terms, 1.0)
        for doc_id, (template, _) in enumerate(cases)
    ]
    assert (
        collect_sorted(matches_df, "doc_id", "license", "terms", "containment")
        == expected
    )
    assert_no_python_udfs(matches_df)


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_edited_copies_match_exact_containment(spark, tune, broadcast_bytes):
    tune(settings.BROADCAST_BYTES.key, broadcast_bytes)
    rng = Random(2)
    templates = [
        Template(f"L{size}", f"L{size}", "reserved", prose(rng, size))
        for size in (4, 7, 12, 30, 90)
    ]
    texts = []
    for _ in range(150):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randrange(len(words) // 10 + 2)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        texts.append(
            f"{prose(rng, rng.randrange(40))} {' '.join(words)} {prose(rng, rng.randrange(40))}"
        )
    containments = [
        (
            doc_id,
            template.license,
            len(shingles(template.text) & shingles(text))
            / len(shingles(template.text)),
        )
        for doc_id, text in enumerate(texts)
        for template in templates
    ]
    expected = sorted(row for row in containments if row[2] >= 0.8)
    assert any(containment < 1 for *_, containment in expected) and len(expected) < len(
        texts
    )
    matches_df = find_licenses(make_corpus_df(spark, enumerate(texts)), templates)
    assert collect_sorted(matches_df, "doc_id", "license", "containment") == expected


def test_scans_input_once_and_verifies_every_text_for_duplicate_ids(spark, output):
    template = Template("L", "L", "reserved", prose(Random(4), 40))
    prefix = " ".join(template.text.split()[:20])
    rows = [
        (1, prefix),
        (1, template.text),
        (2, template.text),
        (2, prefix),
        (3, prefix),
    ]
    make_corpus_df(spark, rows).coalesce(1).write.parquet(output)
    matches_df = find_licenses(spark.read.parquet(output), [template])
    assert get_physical_plan(matches_df).count("FileScan") == 1
    assert collect_sorted(matches_df, "doc_id", "containment") == [(1, 1.0), (2, 1.0)]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    filler = prose(Random(3), 60_000)
    fragmented_notice = f"released under the {filler[:900]} under the MIT {filler[:900]} the MIT license"
    rows = [
        (1, None),
        (2, ""),
        (3, "MIT"),
        (4, f"{filler} {notice} All rights reserved"),
        (5, fragmented_notice),
    ]
    actual = collect_sorted(
        find_licenses(
            make_corpus_df(spark, [*rows, (6, notice), (6, notice), (None, notice)])
        )
    )
    assert [row[:2] for row in actual] == [
        (None, "MIT"),
        (4, "All-Rights-Reserved"),
        (4, "MIT"),
        (6, "MIT"),
    ]
    assert actual[2][-1] == pytest.approx(60_000, abs=8)
    assert find_licenses(make_corpus_df(spark, [])).isEmpty()


def test_handles_edited_distant_versioned_and_combined_notices(spark):
    text_by_license = {
        template.license: template.text
        for template in sorted(TEMPLATES, key=lambda t: len(t.text))
    }
    edited_agpl = text_by_license["AGPL-3.0"].replace(
        "is free software", "is libre software"
    )
    edited_bsd = text_by_license["BSD-3-Clause"].replace(
        "copyright holder", "University"
    )
    cases = {
        f"{edited_bsd} THIS SOFTWARE IS PROVIDED": "BSD-3-Clause",
        f"{edited_agpl} {prose(Random(5), 3000)} {text_by_license['GPL-2.0']}": "AGPL-3.0 GPL-2.0",
        "licensed under the GNU General Public License, version 1": "",
        text_by_license["GPL-2.0"].replace("version 2", "version 1"): "",
        "SPDX-License-Identifier: MIT OR GPL-3.0": "GPL-3.0 MIT",
        "// SPDX-License-Identifier: (GPL-2.0+ WITH Some-note OR ISC) AND MIT\nThis OR Unlicense": "GPL-2.0 ISC MIT",
    }
    actual = collect_sorted(
        find_licenses(make_corpus_df(spark, enumerate(cases))), "doc_id", "license"
    )
    assert actual == [
        (doc_id, name)
        for doc_id, names in enumerate(cases.values())
        for name in names.split()
    ]


def test_reports_all_tied_licenses_in_a_family(spark):
    text = prose(Random(6), 30)
    templates = [
        Template(name, "family", "reserved", f"{text} {name}") for name in "AB"
    ]
    assert collect_sorted(
        find_licenses(make_corpus_df(spark, [(1, text)]), templates), "license"
    ) == [("A",), ("B",)]


def test_reports_all_complete_notices_in_sample_documents(spark, medium_dir):
    license_shingles = [
        (template.license, shingles(template.text)) for template in TEMPLATES
    ]
    texts = collect_sorted(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text"
    )
    doc_shingles = ((doc_id, shingles(text)) for doc_id, text in texts)
    expected = sorted(
        {
            (doc_id, name)
            for doc_id, present in doc_shingles
            for name, required in license_shingles
            if required <= present
        }
    )
    assert (
        expected
        and collect_sorted(license_notices(spark, medium_dir), "doc_id", "license")
        == expected
    )
