"""Tests for patience alignment and license notice detection in synthetic text."""

import random
import re
from itertools import combinations, pairwise

import pytest

from chartferry.llm.license_scan import scan_licenses
from chartferry.llm.license_templates import LICENSE_TEXTS_DIR, TEMPLATES, Template
from chartferry.llm.patience import patience_align
from chartferry.llm.queries import license_notices
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

SAMPLE_NOTICES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "under the MIT License": "MIT",
    "under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Apache License, Version 2.0": "Apache-2.0",
}


def notices(spark, texts):
    docs = documents(spark, enumerate(texts)).selectExpr("*", "'x' AS notices")
    return [row.notices for row in scan_licenses(docs).collect()]


def test_unique_words_align_along_a_longest_increasing_subsequence():
    rng = random.Random(12)
    for _ in range(50):
        text = rng.sample(range(9), 9)
        increasing = (
            c for n in range(10) for c in combinations(text, n) if list(c) == sorted(c)
        )
        assert len(patience_align(list(range(9)), text)) == max(map(len, increasing))


def test_repeated_words_are_aligned_between_anchors():
    template = "the cat and the dog and the end".split()
    text = "the cat or the dog and the".split()
    assert patience_align(template, text) == [
        (0, 0),
        (1, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
    ]


def test_alignment_pairs_equal_words_in_order():
    rng = random.Random(13)
    for _ in range(200):
        template, text = (rng.choices(range(6), k=rng.randint(0, 25)) for _ in range(2))
        pairs = patience_align(template, text)
        assert all(template[i] == text[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
        assert len(patience_align(text, text)) == len(text)


def test_detects_exactly_the_injected_notices_in_sample_corpus(
    spark, sample_export, sample_texts
):
    expected = {
        doc_id: ",".join(
            sorted(name for phrase, name in SAMPLE_NOTICES.items() if phrase in text)
        )
        for doc_id, text in sample_texts
    }
    actual = license_notices(spark, sample_export).collect()
    assert {row.doc_id: row.licenses for row in actual} == expected
    assert {(bool(row.license), row.coverage) for row in actual} == {
        (True, 1.0),
        (False, 0.0),
    }


def test_distinguishes_similar_templates_when_notice_is_repeated(spark):
    filler = (
        generate_prose(random.Random(14), 300)
        + " the license of this work is under review. "
    )
    actual = notices(spark, [f"{filler}{t.text} {t.text}\n{filler}" for t in TEMPLATES])
    for template, doc_notices in zip(TEMPLATES, actual):
        assert [(n.license, n.coverage) for n in doc_notices] == [
            (template.license, 1.0)
        ] * 2


def test_reworded_notice_has_partial_coverage_and_exact_span(spark):
    notice = (
        "THIS fine work is\n * released under the GNU General-Public License (version 3"
    )
    text = f"😀 é {generate_prose(random.Random(15), 40_000)} {notice})."
    ((actual,),) = notices(spark, [text])
    assert (actual.license, text[actual.start : actual.end]) == ("GPL-3.0", notice)
    assert actual.coverage == pytest.approx(11 / 12)


def test_ignores_mentions_unknown_licenses_and_edge_case_texts(spark):
    negatives = [
        "Released under the XYZ License.",
        "Reserved rights, all.",
        "MIT has a license.",
    ]
    assert not any(
        notices(spark, [*negatives, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "mit " * 2_000])
    )
    assert notices(spark, []) == []


def test_rejects_keywords_missing_from_template(spark):
    with pytest.raises(ValueError, match="needs key words"):
        scan_licenses(documents(spark, []), [Template("Own", "absent", "Some notice.")])


def test_edited_full_text_matches_only_its_own_license(spark):
    rng = random.Random(16)
    paths = sorted(LICENSE_TEXTS_DIR.glob("*.txt"))
    edited = []
    for path in paths:
        words = path.read_text(encoding="utf-8").split()
        trimmed = words[5 : len(words) * 9 // 10]
        edited.append(
            " ".join(word for word in trimmed if len(word) > 8 or rng.random() > 0.03)
        )
    actual = notices(spark, edited)
    assert [[notice.license for notice in doc_notices] for doc_notices in actual] == [
        [p.stem] for p in paths
    ]


def test_handles_spdx_tags_older_versions_and_negations(spark):
    cases = {
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "Licensed under CC BY-NC 2.0.": ["CC-BY-NC-2.0"],
        "This is not licensed under the MIT License": [],
        "It isn’t currently released under the MIT License.": [],
        "This work is NOT licensed under the GNU General Public License, version 3.": [],
        "Compare the GNU General Public License, version 2.": [],
        "Like it or not. Licensed under the MIT License.": ["MIT"],
        "Do not copy All rights reserved": ["LicenseRef-All-Rights-Reserved"],
    }
    actual = (
        [notice.license for notice in doc_notices]
        for doc_notices in notices(spark, cases)
    )
    assert dict(zip(cases, actual)) == cases


def brute_force_coverage(template: Template, text: str) -> float:
    """Return the best coverage over windows up to twice the template length, or 0 if below 0.75."""
    keywords, template_words, words = (
        re.findall("[a-z0-9]+", part.lower())
        for part in (template.key_words, template.text, text)
    )
    best_coverage = 0.0
    for start in range(len(words)) if set(keywords) <= set(words) else ():
        for end in range(
            start + len(template_words) // 2, start + 2 * len(template_words)
        ):
            pairs = patience_align(template_words, words[start:end])
            insertions = pairs[-1][1] - pairs[0][1] + 1 - len(pairs) if pairs else 0
            if (
                set(keywords) <= {template_words[i] for i, _ in pairs}
                and insertions <= len(template_words) // 2
            ):
                best_coverage = max(best_coverage, len(pairs) / len(template_words))
    return best_coverage if best_coverage >= 0.75 else 0.0


def test_keyword_anchored_alignment_matches_brute_force(spark):
    rng = random.Random(17)
    short_templates = [t for t in TEMPLATES if len(t.text) < 100]
    for template in rng.sample(short_templates, 6):
        words, texts = template.text.split(), []
        for _ in range(40):
            edits = (
                rng.choices([w, "", "other", f"{w} extra"], [20, 1, 1, 1])
                for w in words
            )
            texts.append(
                " ".join(
                    [
                        generate_prose(rng, 8),
                        *(word for (word,) in edits),
                        generate_prose(rng, 8),
                    ]
                )
            )
        scanned = scan_licenses(
            documents(spark, enumerate(texts)), [template]
        ).collect()
        actual = [
            max((notice.coverage for notice in row.notices), default=0.0)
            for row in scanned
        ]
        assert actual == [brute_force_coverage(template, text) for text in texts]


def test_selects_first_license_in_text_on_coverage_tie(spark, tmp_path):
    notice_texts = ["Released under the MIT License.", "All rights reserved."]
    texts = [" ".join(notice_texts), " ".join(reversed(notice_texts))]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    licenses = [
        row.license for row in sorted(license_notices(spark, str(tmp_path)).collect())
    ]
    assert licenses == ["MIT", "LicenseRef-All-Rights-Reserved"]
