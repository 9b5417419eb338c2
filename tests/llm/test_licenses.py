"""Tests for license detection by normalized text digest. The copyright holders are fictional."""

import textwrap
from hashlib import sha256

from tests.llm.corpus import create_documents_df, create_edge_case_df, create_padded_df
from tests.support import column, physical_plan, rows
from watchfloor.llm import queries
from watchfloor.llm.known_licenses import LICENSE_TEXTS
from watchfloor.llm.licenses import read_licenses, scan_licenses

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_full_text_match_ignores_formatting_but_rejects_modified_terms(
    spark, any_scale
):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    cases = {text: name for name, text in LICENSE_TEXTS.items()}
    cases |= {
        textwrap.indent(textwrap.fill(mit, width), " * "): "MIT"
        for width in range(20, 60)
    }
    cases |= {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2001 Kim\r\n© Lee\r\n{mit.upper()}": "MIT",
        mit.replace(" and ", " & ").replace("sublicense", "sub-licence"): "MIT",
        f"# (C) 1999 Example Ltd\n# All rights reserved.\n{bsd}": "BSD-3-Clause",
        bsd.replace("1. ", "(a) ")
        .replace("2. ", "- ")
        .replace("holder", "owner"): "BSD-3-Clause",
        mit.replace("without restriction", "with restriction"): None,
        f"{mit}\nThe software shall be used for good.": None,
        LICENSE_TEXTS["Apache-2.0"].replace("2.0", "1.1"): None,
    }
    actual = column(
        scan_licenses(create_documents_df(spark, cases)), "text_license", "doc_id"
    )
    assert actual == list(cases.values())


def test_query_detects_standalone_notice_lines(spark, data_dir, documents):
    expected = [
        sorted(
            {
                NOTICES[line]
                for line in (row["text"] or "").split("\n")
                if line in NOTICES
            }
        )
        for row in documents
    ]
    actual = column(queries.license_scan(spark, data_dir), "licenses", "doc_id")
    assert any(expected) and all(
        set(required) <= set(detected) for required, detected in zip(expected, actual)
    )
    for document, licenses in zip(documents, actual):
        text = (document["text"] or "").lower()
        assert not licenses or "licens" in text or "rights reserved" in text


def test_ignores_license_mention_but_detects_spdx_identifier(spark):
    texts = [
        "It is not released under the MIT License.",
        "// SPDX-License-Identifier: ISC\nint x;",
    ]
    assert column(
        scan_licenses(create_documents_df(spark, texts)), "licenses", "doc_id"
    ) == [[], ["ISC"]]


def test_loads_license_catalog_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text(
        "Copyright <year> <owner>\nDo as\nyou please."
    )
    result_df = scan_licenses(
        create_documents_df(spark, ["do as you\nplease"]),
        read_licenses(spark, str(tmp_path)),
    )
    assert rows(result_df.drop("text_digest")) == [
        {"doc_id": 0, "text_license": "Own-1.0", "licenses": ["Own-1.0"]}
    ]


def test_handles_edge_case_rows(spark):
    license_rows = [
        ("empty", ""),
        ("null", None),
        (None, "x"),
        ("b", "日本語"),
        ("a", "日本 語"),
    ]
    catalog_df = create_padded_df(spark, "license string, text string", license_rows)
    actual = rows(scan_licenses(create_edge_case_df(spark), catalog_df))
    assert len(actual) == 9
    assert [row["licenses"] for row in actual if row["licenses"]] == [["a"]]
    assert sum(row["text_digest"] == sha256().hexdigest() for row in actual) == 4
    assert rows(scan_licenses(create_documents_df(spark, []))) == []


def test_plan_has_single_file_scan_and_no_python_udfs(spark, data_dir, capsys):
    plan = physical_plan(queries.license_scan(spark, data_dir), capsys)
    assert plan.count("FileScan") == 1
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
