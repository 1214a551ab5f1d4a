"""Test licence scanning against brute-force Dice coefficients for every line and template."""

import random
import re

from dewline.llm import license_templates as texts
from dewline.llm.license_templates import Template
from dewline.llm.licenses import LicenseScanner
from tests.llm.corpora import (
    to_multiset,
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
)

# Synthetic documents that contain real licence wording.
CASES = [
    ("Released under the MIT Licence.", ["MIT"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
    ),
    (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        ["LGPL-3.0"],
    ),
    ("This work is licensed under the GNU General Public License, version 7.", []),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
    ("She was released under the terms of her bail, with all rights intact.", []),
    (
        f"(c) A. Person. All rights reserved.\n{texts.BSD_3_CLAUSE}",
        ["BSD-3-Clause", texts.ALL_RIGHTS_RESERVED],
    ),
    (texts.BSD_2_CLAUSE.replace("COPYRIGHT HOLDER", "REGENT"), ["BSD-2-Clause"]),
    (
        texts.APACHE_HEADER.replace("\n", "\n * ").replace("http:", "https:"),
        ["Apache-2.0"],
    ),
    (f"{texts.ISC.lower()}\n{texts.MIT.replace(', ', ',\n# ')}", ["MIT", "ISC"]),
    (texts.MIT[:300], []),
]


def dice(left: str, right: str) -> float:
    left_bigrams, right_bigrams = (
        {*zip(words, words[1:])}
        for words in (re.findall(r"\w+", text) for text in (left, right))
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def test_detects_license_texts_and_notices_embedded_in_prose(spark):
    rows = [
        (doc_id, f"{generate_prose(1, 40)}\n{text}\n{generate_prose(2, 40)}")
        for doc_id, (text, _) in enumerate(CASES)
    ]
    actual = sorted(LicenseScanner().scan(table(spark, rows)).collect())
    assert [[match.license for match in row.license_matches] for row in actual] == [
        licenses for _, licenses in CASES
    ]
    (match,) = actual[0].license_matches
    assert (actual[0].text[match.start : match.end], match.dice) == (
        "Released under the MIT Licence",
        1.0,
    )


def test_size_pruning_does_not_miss_matches(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(60)]

    def generate_text() -> str:
        words = vocabulary[rng.randrange(20) :][: rng.randint(8, 40)]
        return " ".join(word for word in words if rng.random() < 0.95)

    templates = [Template(f"t{i}", generate_text()) for i in range(12)]
    actual = (
        LicenseScanner(templates)
        .scan(table(spark, [(i, generate_text()) for i in range(300)]))
        .collect()
    )
    best_scores = [
        max(dice(row.text, template.text) for template in templates) for row in actual
    ]
    assert [row.license is not None for row in actual] == [
        score >= 0.8 for score in best_scores
    ]
    assert all(
        row.dice == dice(row.text, templates[int(row.license[1:])].text)
        for row in actual
        if row.license
    )
    assert 30 < sum(score >= 0.8 for score in best_scores) < 270


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License.\n"
    rows = [
        (1, None),
        (2, ""),
        (3, "MIT"),
        (None, f"{generate_prose(1, 300_000)} {notice}"),
        (5, notice * 2),
        (5, notice * 2),
    ]
    actual = (
        LicenseScanner()
        .scan(with_clashing_columns(table(spark, rows), "license"))
        .collect()
    )
    expected = {
        (1, None): 1,
        (2, None): 1,
        (3, None): 1,
        (None, "MIT"): 1,
        (5, "MIT"): 2,
    }
    assert to_multiset(actual, "doc_id", "license") == expected
    assert preserves_clashing_columns(actual)
    assert LicenseScanner().scan(table(spark, [])).count() == 0


def test_breaks_ties_alphabetically_by_license_name(spark):
    scanner = LicenseScanner([Template(name, "free for all") for name in "BA"])
    assert scanner.scan(table(spark, [(1, "Free for all!")])).first().license == "A"
