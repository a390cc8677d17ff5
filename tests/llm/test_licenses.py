"""Tests for license detection and classification. The license notices are synthetic."""

import random
import textwrap
from pathlib import Path

import pyarrow as pa
import pytest

from costloom.llm import licenses
from costloom.llm.license_templates import LICENSE_KEYWORD_PATTERN, TEMPLATES
from costloom.llm.licenses import find_licenses
from costloom.llm.queries import license_scan
from tests.llm.support import (
    documents,
    get_physical_plan,
    generate_text,
    records,
    load_sample_rows,
)
from tests.support import get_data_folder

TEMPLATE_TEXTS = {
    (template.license, template.kind): template.wording for template in TEMPLATES
}


def scanned(spark, texts):
    return [
        row["findings"]
        for row in records(find_licenses(documents(spark, texts)), "doc_id")
    ]


def scan_texts(*texts, cues=LICENSE_KEYWORD_PATTERN):
    return (
        licenses._LicenseScanner(TEMPLATES, cues, 0.2).scan(pa.array(texts)).to_pylist()
    )


def get_license_kinds(findings):
    return [(finding["license"], finding["kind"]) for finding in findings]


def test_detects_each_template_inside_a_comment(spark):
    templates = [template for template in TEMPLATES if template.kind != "tag"]
    texts = [
        "\n * ".join(
            [
                generate_text(n, 200),
                *textwrap.wrap(template.wording, 60),
                generate_text(-n, 99),
            ]
        )
        for n, template in enumerate(templates)
    ]
    for template, findings in zip(templates, scanned(spark, texts), strict=True):
        assert get_license_kinds(findings) == [(template.license, template.kind)]
        assert findings[0]["missing"] == findings[0]["added"] == []
        assert findings[0]["saved_bytes"] > 0


def test_reports_word_differences_and_rejects_significant_changes(spark):
    mit = TEMPLATE_TEXTS["MIT", "text"]
    gpl = TEMPLATE_TEXTS["GPL-3.0", "header"]
    edited = mit.replace("and/or sell ", "").replace("any person", "any kind person")
    rejected_texts = [
        mit.replace("hereby", "not hereby"),
        mit[:400],
        gpl.replace("version 3", "version 7"),
    ]
    rejected_texts += [
        "A driving license gives no rights to MIT.",
        "Submit license",
        "CC BY-NC 9.0",
    ]
    (finding,), *other_findings = scanned(spark, [edited, *rejected_texts])
    assert (finding["missing"], finding["added"]) == (["and", "or", "sell"], ["kind"])
    assert other_findings == [[]] * len(rejected_texts)


MIT = TEMPLATE_TEXTS["MIT", "text"].replace(
    "<THE AUTHORS OR COPYRIGHT HOLDERS>", "EXAMPLE LTD"
)
BSD_4_CLAUSE_TEXT = TEMPLATE_TEXTS["BSD-3-Clause", "text"].replace(
    "[3.]",
    "* All advertising materials mentioning features or use of this software must display the "
    "following acknowledgment: This product includes software developed by the Example Group. *",
)


@pytest.mark.parametrize(
    ("text", "license", "stated", "modified"),
    [
        (
            f"Copyright Example. All rights reserved. {MIT}",
            "MIT",
            "All-Rights-Reserved MIT",
            "",
        ),
        (
            f"MIT License {MIT} Commercial use of the Software is prohibited.",
            None,
            "",
            "MIT",
        ),
        (MIT.replace("and/or sell ", ""), None, "", "MIT"),
        (
            "For research purposes only. Released under the MIT License.",
            None,
            "",
            "MIT",
        ),
        (BSD_4_CLAUSE_TEXT, "BSD-4-Clause", "BSD-4-Clause", ""),
        ("This file is not under the MIT License.", None, "", ""),
        ("It isn't under GPLv3 but under the ISC License.", "ISC", "ISC", ""),
        ("ISC License or MIT License", "ISC", "ISC MIT", ""),
        ("MIT License or ISC License", "MIT", "ISC MIT", ""),
        ("// SPDX-License-Identifier: MIT-0\nor else", "MIT-0", "MIT-0", ""),
        (
            "<!-- SPDX-License-Identifier: EPL-2.0 --> MIT License",
            "EPL-2.0",
            "EPL-2.0 MIT",
            "",
        ),
        (
            "/* SPDX-License-Identifier: MIT or (GPL-2.0+ WITH Linux-syscall-note) */",
            *("MIT OR (GPL-2.0+ WITH Linux-syscall-note)", "GPL-2.0+ MIT", ""),
        ),
        ("SPDX-License-Identifier: (MIT", None, "", ""),
    ],
)
def test_classifies_stated_and_modified_licenses(text, license, stated, modified):
    (result,) = scan_texts(text)
    assert result["license"] == license
    assert (result["licenses"], result["modified"]) == (
        stated.split(),
        modified.split(),
    )


@pytest.mark.parametrize(
    ("name", "license"),
    [
        *(
            (name, name)
            for name in "Apache-2.0 CC0-1.0 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
        ),
        *((name, f"{name}.0") for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()),
        *(("Artistic", "Artistic-1.0-Perl"), ("BSD", "BSD-3-Clause")),
    ],
)
def test_identifies_system_license_files_without_false_positives(name, license):
    if not (path := Path("/usr/share/common-licenses", name)).exists():
        pytest.skip("this system has no copy of the license")
    (result,) = scan_texts(
        f"{path.read_text()}\n{generate_text(1, 80)} The icons are under CC BY 4.0."
    )
    assert result["license"] == license
    assert {*result["licenses"]} - {"All-Rights-Reserved"} == {license, "CC-BY-4.0"}


FULL_LICENSE_TEXTS = {
    path.stem: path.read_text()
    for path in Path(licenses.__file__).with_name("license_texts").glob("*.txt")
}


@pytest.mark.parametrize(
    "license", [license for license, kind in TEMPLATE_TEXTS if kind == "opening"]
)
def test_detects_edits_throughout_full_license_text(license):
    text = FULL_LICENSE_TEXTS[license]
    middle = text.index(" the ", len(text) // 2)
    near_end = text.rindex(" of ", 0, len(text) - 400)
    original_result, *edited_results = scan_texts(
        text,
        f"{text[:middle]} payable in gold{text[middle:]}",
        f"{text[:middle]} not{text[middle:]}",
        text[:middle] + text[middle + 4 :],
        f"{text[:near_end]} never{text[near_end:]}",
    )
    assert (original_result["license"], original_result["modified"]) == (license, [])
    assert not any(map(str.isalnum, text[original_result["findings"][0]["stop"] :]))
    assert [(result["license"], result["modified"]) for result in edited_results] == [
        (None, [license])
    ] * 4
    assert [
        (result["findings"][0]["missing"], result["findings"][0]["added"])
        for result in edited_results
    ] == [
        *(
            ([], ["payable", "in", "gold"]),
            ([], ["not"]),
            (["the"], []),
            ([], ["never"]),
        )
    ]


def test_title_or_truncated_license_match_excludes_following_text():
    suffix = f" {generate_text(1, 80)} The icons are under CC BY 4.0."
    terms = FULL_LICENSE_TEXTS["GPL-3.0"].partition("0. Definitions")[0]
    title_result, truncated_result = scan_texts(
        TEMPLATE_TEXTS["GPL-3.0", "opening"] + suffix, terms + suffix
    )
    assert title_result["licenses"] == ["CC-BY-4.0", "GPL-3.0"]
    assert (truncated_result["licenses"], truncated_result["modified"]) == (
        ["CC-BY-4.0"],
        ["GPL-3.0"],
    )
    assert truncated_result["findings"][0]["stop"] == len(terms.rstrip())
    assert truncated_result["findings"][0]["missing"][:2] == ["0", "definitions"]


def test_accepts_standard_variants_and_flags_additional_terms():
    apache = FULL_LICENSE_TEXTS["Apache-2.0"]
    gpl = FULL_LICENSE_TEXTS["GPL-2.0"]
    terms, end_marker, _ = apache.partition("END OF TERMS AND CONDITIONS")
    with_copyright = apache.replace(
        "[yyyy] [name of copyright owner]", "2020 The Example Authors"
    )
    for result in scan_texts(
        terms, terms + end_marker, with_copyright.replace("http:", "https:")
    ):
        assert (result["license"], result["modified"]) == ("Apache-2.0", [])
    (changed_address_result,) = scan_texts(
        gpl.replace("51 Franklin Street, Fifth Floor", "59 Temple Place")
    )
    assert (changed_address_result["license"], changed_address_result["modified"]) == (
        "GPL-2.0",
        [],
    )
    for result in scan_texts(
        f"{terms} 10. Each user owes Example Ltd a yearly fee in gold. {end_marker}",
        f"{apache} Commercial use is prohibited.",
        apache.replace("[name of copyright owner]", "Example, for research purposes"),
    ):
        assert (result["license"], result["modified"]) == (None, ["Apache-2.0"])


def test_detects_full_license_text_without_title():
    body = (
        FULL_LICENSE_TEXTS["GPL-2.0"]
        .partition("June 1991")[2]
        .partition("END OF TERMS")[0]
        .strip()
    )
    edited = body.replace("royalty-free", "royalty")
    texts = [
        f"{generate_text(1, 30_000)} {terms} {generate_text(2, 500)}"
        for terms in (body, edited)
    ]
    original_result, edited_result = scan_texts(*texts)
    assert original_result["license"] == "GPL-2.0"
    assert (
        texts[0][
            original_result["findings"][0]["start"] : original_result["findings"][0][
                "stop"
            ]
        ]
        == body[:-1]
    )
    assert (edited_result["modified"], edited_result["findings"][0]["missing"]) == (
        ["GPL-2.0"],
        ["free"],
    )


def test_distinguishes_concatenated_license_texts():
    (result,) = scan_texts(
        "\n".join(FULL_LICENSE_TEXTS[license] for license in sorted(FULL_LICENSE_TEXTS))
    )
    assert (result["licenses"], result["modified"]) == (sorted(FULL_LICENSE_TEXTS), [])


def test_compression_prefilter_matches_exhaustive_alignment(monkeypatch):
    rng, texts = random.Random(0), []
    for seed, template in enumerate(TEMPLATES):
        words = [word for word in template.wording.split() if rng.random() > 0.03]
        texts.append(
            f"{generate_text(seed, 90)} {' '.join(words)} {generate_text(-seed, 90)}"
        )
    prefiltered_results = scan_texts(*texts)
    monkeypatch.setattr(licenses, "_MIN_GAIN", -float("inf"))
    exhaustive_results = scan_texts(*texts, cues=".")
    for result in (*prefiltered_results, *exhaustive_results):
        for finding in result["findings"]:
            del finding["saved_bytes"]
    assert prefiltered_results == exhaustive_results


def test_reports_offsets_of_all_matches_in_long_document(spark):
    filler = "The license and the rights. " * 900
    text = f"😀 mit licence. All Rights Reserved. {filler}{TEMPLATE_TEXTS['ISC', 'text']} {filler}"
    text += f"{generate_text(1, 100_000)} CC BY-NC-SA 4.0"
    (findings,) = scanned(spark, [text])
    assert [text[finding["start"] : finding["stop"]] for finding in findings] == [
        *(
            "mit licence",
            "All Rights Reserved",
            TEMPLATE_TEXTS["ISC", "text"][:-1],
            "CC BY-NC-SA 4.0",
        )
    ]


def test_rows_and_columns_pass_through(spark):
    docs = documents(
        spark, [None, "", "GPLv2", "GPLv2"], [None, 0, 1, 1], findings=list("abcd")
    )
    result_df = find_licenses(docs)
    assert sorted(len(row["findings"]) for row in records(result_df)) == [0, 0, 1, 1]
    assert "Exchange" not in get_physical_plan(result_df)
    assert find_licenses(docs.limit(0)).count() == 0


def test_detects_licenses_in_sample_corpus(spark):
    phrases = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "CC BY-NC 4.0.",
        "GPL-3.0": "GNU General Public License, version 3.",
        "MIT": "MIT License.",
    }
    rows = records(license_scan(spark, get_data_folder("sf0.01")), "doc_id")
    for doc, row in zip(load_sample_rows("sf0.01", "documents"), rows, strict=True):
        assert row["licenses"] == [
            name for name, phrase in phrases.items() if phrase in doc["text"]
        ]
        assert row["license"] in (row["licenses"] or [None])
