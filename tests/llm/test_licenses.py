import textwrap

from heatledger.llm.license_texts import (
    MIT,
    ALL_RIGHTS_RESERVED,
    TEXTS,
    iter_license_texts,
)
from heatledger.llm.licenses import scan_licenses
from tests.llm.corpus import collect_sorted_by_id, documents, generate_text, make_df

# The copyright holders in these test cases are fictional.
CASES = [
    (f"MIT License\n\nCopyright (c) 2031 Bala Kilo\n\n{MIT}\n", ["MIT"], True),
    (
        textwrap.indent(textwrap.fill(MIT.upper(), 30), " * ").replace("\n", "\r\n"),
        ["MIT"],
        True,
    ),
    (
        MIT.replace("sublicense", "sub-licence").replace("HOLDERS", "\nowners"),
        ["MIT"],
        True,
    ),
    (MIT.replace("free of charge", "for a fee"), [], False),
    (MIT[:-10], [], False),
    (f"{MIT} Not for use on Mondays.", [], False),
    (
        "# © Tamo Ltd.\n# All rights reserved.\n"
        + TEXTS["BSD-3-Clause"].replace("2. ", "* "),
        ["BSD-3-Clause"],
        True,
    ),
    (TEXTS["Apache-2.0"].replace("http:", "https:"), ["Apache-2.0"], True),
    (
        f"{generate_text(9, 1)}\n\n{TEXTS['GPL-2.0']}\n\n{generate_text(9, 2)}",
        ["GPL-2.0"],
        False,
    ),
    (
        f"{generate_text(50_000, 3)}\nLicenced under CC BY-NC 4.0!",
        ["CC-BY-NC-4.0"],
        False,
    ),
    (
        "// SPDX-License-Identifier: MIT\nReleased under the MIT License.",
        ["MIT"],
        False,
    ),
    (
        "Licensed under GPLv3\n(c) 2031 Tamo. All Rights Reserved",
        ["GPL-3.0", ALL_RIGHTS_RESERVED],
        False,
    ),
    ("This is not released under the MIT License.", [], False),
    ("Copyright 2031 Tamo", [], False),
    ("", [], False),
    (None, [], False),
]


def test_matching_ignores_formatting_but_not_wording_changes(spark):
    docs = documents(spark, [text for text, *_ in CASES])
    assert collect_sorted_by_id(scan_licenses(docs), "licenses", "is_license") == [
        case[1:] for case in CASES
    ]


def test_every_known_license_text_maps_to_its_id(spark):
    license_ids, texts = zip(*iter_license_texts())
    actual = collect_sorted_by_id(
        scan_licenses(documents(spark, texts)), "licenses", "is_license"
    )
    assert actual == [([license_id], True) for license_id in license_ids]


def test_handles_custom_licenses_with_duplicates_ties_and_nulls(spark):
    license_ids = ["B", "A", "A", None, "C", "D"]
    texts = ["Do it.", "do it", "do it", "x", "?", None]
    custom_licenses = make_df(spark, license_id=license_ids, text=texts)
    result = scan_licenses(documents(spark, ["DO IT", "x", "!"]), custom_licenses)
    assert collect_sorted_by_id(result, "licenses") == [["A", "B"], [], []]


def test_embedded_license_requires_all_paragraphs_consecutively(spark):
    def make_source_file(*paragraphs):
        # The copyright holder and the code are synthetic test data.
        header = "\n\n".join(["Copyright (c) 2020 Somebody", *paragraphs]).replace(
            "\n", "\n * "
        )
        return f"/*\n * {header}\n */\nint main() {{ return 0; }}\n"

    grant, condition, disclaimer = MIT.split("\n\n")
    texts = [
        make_source_file(grant, condition, disclaimer),
        make_source_file(condition, grant, "", condition, disclaimer),
        make_source_file(grant, disclaimer),
        make_source_file(grant, condition, "It shall be used for good.", disclaimer),
        make_source_file(condition, grant, disclaimer),
    ]
    actual = collect_sorted_by_id(
        scan_licenses(documents(spark, texts)), "licenses", "is_license"
    )
    assert actual == [(["MIT"], False)] * 2 + [([], False)] * 3
