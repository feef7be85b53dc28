"""Test license scanning against a brute-force comparison with every template. Notices and owners are fictional."""

import random
import re

import pytest

from airward.llm.license_templates import TEMPLATES, Template
from airward.llm.licenses import read_templates, scan_licenses
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
    with_extra_columns,
)


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_pruned_scan_matches_brute_force(spark):
    rng = random.Random(1)
    templates = [
        Template(f"L{i}", "other", generate_text(rng, rng.randrange(2, 30), 6))
        for i in range(25)
    ]
    lines = [generate_text(rng, rng.randrange(40), 7) for _ in range(300)]
    texts = [
        "".join(rng.choice(lines) + rng.choice(["\n", "\n\n"]) for _ in range(3))
        for _ in range(100)
    ]
    rows = collect_sorted_by_id(
        scan_licenses(make_corpus(spark, texts), templates, threshold=0.55)
    )
    template_bigrams = [
        (name, pairs(license_text)) for name, _, license_text in templates
    ]
    vocabulary = set().union(*(bigrams for _, bigrams in template_bigrams))
    for text, row in zip(texts, rows, strict=True):
        matches, segments = [], list(
            map(pairs, [text, *text.split("\n\n"), *text.split("\n")])
        )
        candidates = [
            bigrams
            for bigrams in segments
            if 200 * len(bigrams & vocabulary)
            >= 55 * (len(bigrams) + len(bigrams & vocabulary))
        ]
        for segment in [*segments, set().union(*candidates)]:
            neg_dice, name, overlap = min(
                (
                    -2 * len(segment & bigrams) / (len(segment) + len(bigrams)),
                    name,
                    len(segment & bigrams),
                )
                for name, bigrams in template_bigrams
            )
            matches += [(-overlap, neg_dice, name)] * (-neg_dice >= 0.55)
        assert row["licenses"] == sorted({name for *_, name in matches})
        _, neg_dice, name = min(matches, default=[None] * 3)
        assert (row["license"], row["dice"]) == (
            name,
            neg_dice and pytest.approx(-neg_dice),
        )
    assert 10 < sum(bool(row["licenses"]) for row in rows) < 95


def test_detects_notices_and_full_texts_at_any_position(spark):
    filler = generate_text(random.Random(2), 20_000)
    commented = "\n".join(f" * {line}" for line in TEMPLATES[1].text.splitlines())
    expected = {
        f"{filler}\nReleased under the MIT Licence": ["MIT"],
        f"/*\n * Copyright 2020 Some Body\n *\n{commented}\n */\n{filler}": ["MIT"],
        "Copyright (c) 2019-2021 A. N. Other Ltd. All rights reserved.": [
            "All-Rights-Reserved"
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "LICENSED UNDER CC0 1.0\r\nLicensed under the Apache License, Version 2.0.": [
            "Apache-2.0",
            "CC0-1.0",
        ],
        "A small tool for sorting socks by colour. Distributed under the ISC License. Have fun with it!": [
            "ISC"
        ],
        "She was released under the terms of her bail and studied at MIT.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    scanned_df = scan_licenses(
        with_extra_columns(make_corpus(spark, list(expected)), "license", "dice")
    )
    assert [row["licenses"] for row in collect_sorted_by_id(scanned_df)] == list(
        expected.values()
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))


@pytest.mark.parametrize("name", ["BSD-2-Clause", "BSD-3-Clause"])
def test_detects_multi_paragraph_license_in_longer_file(spark, name):
    license_text = max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )
    multi_paragraph_text = re.sub(
        r"\s(?=[123]\. |THIS SOFTWARE IS)", "\n\n", license_text
    )
    filler = generate_text(random.Random(3), 2000)
    (row,) = collect_sorted_by_id(
        scan_licenses(
            make_corpus(spark, [f"{filler}\n\n{multi_paragraph_text}\n\n{filler}"])
        )
    )
    assert row["licenses"] == [name]


def test_reads_full_text_templates_from_directory(spark, tmp_path):
    rng = random.Random(4)
    license_texts = {
        name: "\n\n".join(generate_text(rng, 60) for _ in range(30))
        for name in ("GPL-3.0-only", "Made-Up-1.1")
    }
    for name, license_text in license_texts.items():
        (tmp_path / f"{name}.txt").write_text(license_text)
    docs = make_corpus(
        spark,
        [
            f"{generate_text(rng, 5000)}\n\n{license_text}"
            for license_text in license_texts.values()
        ],
    )
    rows = collect_sorted_by_id(
        scan_licenses(docs, [*TEMPLATES, *read_templates(spark, str(tmp_path))])
    )
    assert [(row["license"], row["category"]) for row in rows] == list(
        zip(license_texts, ["copyleft", "unclassified"])
    )


def test_every_template_is_its_own_best_match(spark):
    rows = collect_sorted_by_id(
        scan_licenses(make_corpus(spark, [template.text for template in TEMPLATES]))
    )
    assert [(row["license"], row["category"], row["dice"]) for row in rows] == [
        (*template[:2], 1) for template in TEMPLATES
    ]


def test_handles_empty_corpus_and_empty_templates(spark):
    assert scan_licenses(make_corpus(spark, [])).count() == 0
    assert [
        row["licenses"]
        for row in collect_sorted_by_id(
            scan_licenses(make_corpus(spark, ["a b"] * 2, [1, 1]), [])
        )
    ] == [[], []]
