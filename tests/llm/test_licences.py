"""Test licence matching against brute-force Dice coefficients. The licensed works are synthetic."""

import random
import textwrap

import pytest

from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_corpus,
    make_empty_corpus,
    random_text,
    with_edge_case_rows,
)
from windrow.llm.licence_templates import TEMPLATES
from windrow.llm.licences import scan_licences


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(8)

    def generate_phrase():
        return " ".join(rng.choices("abcd", k=rng.randrange(2, 14)))

    def bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    def full_text(text, _):
        return [text]

    def sliding_windows(text, template):
        words, width = text.split(), len(template.split())
        return [
            text,
            *(" ".join(words[n : n + width]) for n in range(len(words) - width + 1)),
        ]

    def find_best_match(text, get_spans):
        candidates = [
            (n, bigrams(t), bigrams(span))
            for n, t in templates
            for span in get_spans(text, t)
        ]
        neg_dice, _, name = min(
            (-2 * len(b & a) / (len(b) + len(a)), -len(a), n) for n, a, b in candidates
        )
        return (name, pytest.approx(-neg_dice)) if -neg_dice >= 0.8 else (None, None)

    templates = [(f"licence-{n}", generate_phrase()) for n in range(12)]
    suffixes = (generate_phrase()[: n % 9] + " x" * (n % 3) for n in range(400))
    rows = [
        (n, f"{rng.choice(templates)[1]} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    actual = collect_sorted(
        scan_licences(make_corpus(spark, rows), templates), "doc_id", "licence", "dice"
    )
    assert actual == [
        (doc_id, *find_best_match(text, sliding_windows)) for doc_id, text in rows
    ]
    assert (
        20
        < sum(find_best_match(text, full_text)[0] is not None for _, text in rows)
        < 380
    )

    rows = [(n, f"{generate_phrase()} x {generate_phrase()[:5]}") for n in range(400)]
    actual = collect_sorted(
        scan_licences(make_corpus(spark, rows), templates), "doc_id", "licence", "dice"
    )
    assert actual == [
        (doc_id, *find_best_match(text, sliding_windows)) for doc_id, text in rows
    ]
    assert 20 < sum(row[1] is not None for row in actual) < 380


def test_licences_in_same_line_or_block_are_each_matched_once(spark):
    mit, _, bsd_2, bsd_3 = (" ".join(template.split()) for _, template in TEMPLATES[:4])
    rights_reserved = ("LicenseRef-All-Rights-Reserved", 1.0, 1, 1)
    prefix = random_text(1, 300)
    suffix = random_text(2, 300)
    reworded = "Licensed under the new Apache License, Version 2.0"
    cases = {
        "Copyright 2024 Acme Inc. All rights reserved.": [rights_reserved],
        f"{mit}\n\n{bsd_2}": [("BSD-2-Clause", 1.0, 3, 3), ("MIT", 1.0, 1, 1)],
        f"{TEMPLATES[0][1]}{TEMPLATES[2][1]}": [
            ("BSD-2-Clause", 1.0, 17, 33),
            ("MIT", 1.0, 2, 15),
        ],
        f"{prefix} all rights reserved {bsd_3} {suffix}": [
            ("BSD-3-Clause", 1.0, 1, 1),
            rights_reserved,
        ],
        f"{prefix}\n\n{prefix} released under\nthe MIT licence {suffix}": [
            ("MIT", 1.0, 3, 4)
        ],
        f"{prefix}. {reworded}. {suffix}": [("Apache-2.0", 0.8, 1, 1)],
    }
    actual = scan_licences(make_corpus(spark, list(enumerate(cases)))).collect()
    assert {row.doc_id: row.matches for row in actual} == dict(
        enumerate(cases.values())
    )


def test_matches_every_template_rewrapped_in_long_file(spark):
    def make_source_file(template):
        header = textwrap.indent(textwrap.fill(template.upper(), 50), " * ")
        return f"{random_text(1, 30)}\n/*\n{header}\n */\n{random_text(2, 500)}"

    rows = [
        (n, make_source_file(template)) for n, (_, template) in enumerate(TEMPLATES)
    ]
    actual = collect_sorted(
        scan_licences(make_corpus(spark, rows)), "doc_id", "licence", "dice"
    )
    assert actual == [(n, name, 1.0) for n, (name, _) in enumerate(TEMPLATES)]


def test_locates_notices_and_ignores_mentions(spark):
    notices = (
        "released under the MIT licence https://example.org/x\nAll rights reserved."
    )
    texts = [
        f"{random_text(1, 9)}\n{notices}",
        "We talked all day about what is under the MIT License.",
    ]
    actual = scan_licences(
        make_corpus(spark, rows := with_edge_case_rows(texts))
    ).collect()
    assert len(actual) == len(rows)
    assert [
        (row.doc_id, row.matches) for row in actual if row.licence or row.matches
    ] == [(0, [("MIT", 1.0, 2, 2), ("LicenseRef-All-Rights-Reserved", 1.0, 3, 3)])] * 2


def test_empty_tables(spark):
    assert scan_licences(make_empty_corpus(spark)).collect() == []
    assert collect_sorted(scan_licences(make_corpus(spark, [(1, "a b")]), [])) == [
        (1, None, None, [])
    ]
