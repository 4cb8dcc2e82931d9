"""Tests for license matching against a reference TF-IDF, and for inheritance. Sample files are synthetic."""

import math
import re
from collections import Counter

import pytest

from tests.helpers import collect_sorted, read_capture_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_prose,
    with_conflicting_columns,
)
from wordtide.llm.license_texts import TEMPLATES, LicenseTemplate
from wordtide.llm.licenses import scan_licenses

FILE_SCHEMA = "doc_id long, path string, text string"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def get_license_text(license_id):
    return next(
        template.text for template in TEMPLATES if template.license == license_id
    )


def comment_out(text):
    return "".join(f"# {line}\n" for line in text.splitlines())


def test_license_precedence_is_header_then_nearest_license_file(spark):
    root_license = "app/LICENSE"
    vendor_license = "app/vendor/zip/COPYING.txt"
    cases = {
        root_license: (
            f"Copyright (c) 2024 Somebody\n\n{get_license_text('MIT')}",
            "MIT",
            "license_file",
            root_license,
        ),
        "app/main.py": (generate_prose(1), "MIT", "inherited", root_license),
        "/app//deep/er/still.py": (None, "MIT", "inherited", root_license),
        "app/license.py": (
            "def check_license(key): return key",
            "MIT",
            "inherited",
            root_license,
        ),
        "app/own.py": (
            comment_out(get_license_text("Apache-2.0")) + generate_prose(2, 900),
            "Apache-2.0",
            "header",
            "app/own.py",
        ),
        "app/own.c": (
            f"/* {get_license_text('GPL-2.0')} */ {generate_prose(3, 900)}",
            "GPL-2.0",
            "header",
            "app/own.c",
        ),
        "app/tag.rs": (
            "// SPDX-License-Identifier: LGPL-2.1\nfn main() {}",
            "LGPL-2.1",
            "header",
            "app/tag.rs",
        ),
        "app/docs/LICENSE.md": (
            "Ask us for a license.",
            "MIT",
            "inherited",
            root_license,
        ),
        vendor_license: (
            f"All rights reserved.\n\n{get_license_text('BSD-3-Clause')}",
            "BSD-3-Clause",
            "license_file",
            vendor_license,
        ),
        "app/vendor/zip/src/zip.c": ("", "BSD-3-Clause", "inherited", vendor_license),
        "app/vendor/zipper/other.c": ("", "MIT", "inherited", root_license),
        "application/main.py": (generate_prose(4), None, None, None),
        "book": (
            f"{LONG_TEXT} Copyright 2024 Somebody. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
            "book",
        ),
        None: ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0", "header", None),
    }
    files_df = spark.createDataFrame(
        [(1, path, row[0]) for path, row in cases.items()], FILE_SCHEMA
    )
    result_df = scan_licenses(with_conflicting_columns(files_df))
    actual = {
        path: tuple(rest)
        for path, *rest in collect_sorted(
            result_df, "path", "license", "origin", "license_path"
        )
    }
    assert actual == {path: row[1:] for path, row in cases.items()}


def test_similarity_matches_tf_idf_cosine(spark):
    template = "Use this work under the tide license, the tide license only"
    texts = [
        "use the tide license for this tide work",
        "the tide",
        "the end",
        "this and the other",
    ]

    def compute_tf_idf(text):
        term_freq = Counter(re.findall(r"\w+", text.lower()))
        doc_freq = {
            term: max(sum(term in doc.split() for doc in texts), 1)
            for term in term_freq
        }
        weights = {
            term: (1 + math.log(term_freq[term]))
            * (1 + math.log(5 / (1 + doc_freq[term])))
            for term in term_freq
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    similarity = sum(
        weight * compute_tf_idf(template).get(term, 0)
        for term, weight in compute_tf_idf(texts[0]).items()
    )
    files_df = spark.createDataFrame(
        [(n, f"{n}.txt", text) for n, text in enumerate(texts)], FILE_SCHEMA
    )
    templates = [
        LicenseTemplate("Tide-B", template),
        LicenseTemplate("Tide-A", template),
    ]
    actual = collect_sorted(
        scan_licenses(files_df, templates, min_similarity=0.1).dropna(),
        "doc_id",
        "license",
        "similarity",
    )
    assert actual == [(0, "Tide-A", pytest.approx(similarity))]


def test_detects_all_corpus_notices_without_false_positives(spark, medium_capture):
    doc_rows = read_capture_rows(medium_capture, "documents")
    expected = {
        row.doc_id: license_id
        for row in doc_rows
        for notice, license_id in NOTICES.items()
        if notice in row.text
    }
    files_df = spark.createDataFrame(
        [(row.doc_id, None, row.text) for row in doc_rows], FILE_SCHEMA
    )
    actual = dict(
        collect_sorted(
            scan_licenses(files_df).dropna(subset=["license"]), "doc_id", "license"
        )
    )
    assert expected and expected.items() <= actual.items()
    assert set(actual) <= {
        row.doc_id
        for row in doc_rows
        if re.search("licens|rights", row.text, re.IGNORECASE)
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_returns_one_result_per_input_row(spark, rows):
    files_df = spark.createDataFrame(
        [(doc_id, source, text) for doc_id, text, source in rows], FILE_SCHEMA
    )
    assert collect_sorted(scan_licenses(files_df)) == [
        (*row, None, None, None, None)
        for row in collect_sorted(files_df, "doc_id", "path")
    ]


def test_rejects_template_without_license_keywords(spark):
    with pytest.raises(ValueError, match="cues"):
        scan_licenses(
            spark.createDataFrame([], FILE_SCHEMA),
            [LicenseTemplate("Odd", "Do as you please.")],
        )
