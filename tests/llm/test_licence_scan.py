import random
import re

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    lower_ascii,
    sort_rows,
    generate_text,
    row,
    table,
    collect_sorted_tuples,
    write_documents,
)
from tillhouse.llm.jobs import licence_report
from tillhouse.llm.licence_notices import NOTICES, PHRASES
from tillhouse.llm.licence_scan import scan_licences
from tillhouse.llm.suffix_automaton import SuffixAutomaton


def test_matching_statistics_agree_with_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        templates = ["".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(3)]
        text, automaton = "".join(rng.choices("abcd", k=20)), SuffixAutomaton(templates)
        for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
            assert length == max(
                n
                for n in range(end + 1)
                if any(text[end - n : end] in t for t in templates)
            )
            expected_ends = {
                (template_id, pos)
                for template_id, template in enumerate(templates)
                for pos in range(len(template) + 1)
                if length and template[:pos].endswith(text[end - length : end])
            }
            assert {
                (template_id, pos)
                for template_id, ends in automaton.ends[state].items()
                for pos in ends
            } == expected_ends


def test_phrase_matches_agree_with_brute_force(spark, tmp_path):
    fragments = [
        "CC",
        "by",
        "cc by",
        "General",
        "public license",
        "GNU",
        "all rights",
        "Reserved",
        "byé",
        "the",
        "nc 4.0",
    ]
    rng = random.Random(2)
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" -_\n, ") for _ in range(25))
        for _ in range(200)
    ]
    rows = [
        *map(row, range(200), texts),
        row(300, "all rights"),
        row(301, "reserved"),
        *EDGE_CASE_ROWS,
    ]
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        matches = [
            (pos, label)
            for pos in range(len(words))
            for label, phrase in PHRASES
            if words[pos : pos + len(phrase.split())] == phrase.split()
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    report_df = licence_report(spark, write_documents(spark, tmp_path, rows))
    assert collect_sorted_tuples(report_df, *report_df.columns[:6]) == sort_rows(
        expected
    )
    for r in report_df.collect():
        assert (
            set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
            and 0 <= r.score <= 1
        )


def test_chains_in_order_matches_across_small_gaps(spark):
    words = max((text for label, text in NOTICES if label == "mit"), key=len).split()
    texts = [
        " ".join(
            [
                generate_text(1, 10),
                *words[:30],
                "Made Up Ltd",
                *words[32:],
                generate_text(2, 500),
                *words,
            ]
        ),
        " ".join([*words[45:], *words[:45]]),
        " ".join([*words[:45], generate_text(3, 100), *words[45:]]),
        "Licensed under the Apache License, Version 1.1; GNU General Public License, version 3.",
    ]
    actual = (
        scan_licences(table(spark, [*map(row, range(4), texts)]))
        .orderBy("doc_id")
        .collect()
    )
    notice_length = actual[1].n_words
    edited_match, exact_match = actual[0].notices
    assert tuple(edited_match) == (
        "mit",
        10,
        10 + notice_length + 1,
        (notice_length - 2) / notice_length,
    )
    assert (
        exact_match.label,
        exact_match.end - exact_match.start,
        exact_match.coverage,
    ) == ("mit", notice_length, 1)
    assert [[notice.label for notice in r.notices] for r in actual[1:]] == [
        [],
        [],
        ["gpl-3.0"],
    ]


def test_distinguishes_related_licences(spark):
    gnu_template = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        {} General Public License as published by the Free Software Foundation{}"""
    version_clause = (
        ", either version {} of the License, or (at your option) any later version."
    )
    labels_by_notice = {
        gnu_template.format("Affero", version_clause.format(3)): ["agpl-3.0"],
        gnu_template.format("Affero", "."): ["agpl"],
        gnu_template.format("", version_clause.format(3)): ["gpl-3.0"],
        gnu_template.format("", version_clause.format(2)): ["gpl-2.0"],
        gnu_template.format("", "."): ["gpl"],
        gnu_template.format("Lesser", version_clause.format(2.1)): ["lgpl-2.1"],
        "// SPDX-License-Identifier: Apache-2.0\n# SPDX-License-Identifier: MIT": [
            "apache-2.0",
            "mit",
        ],
        "Creative Commons Attribution-NoDerivatives 4.0 International": [
            "cc-by-nd-4.0"
        ],
        "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    }
    actual = (
        scan_licences(table(spark, [*map(row, range(9), labels_by_notice)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [[notice.label for notice in r.notices] for r in actual] == list(
        labels_by_notice.values()
    )


def test_handles_empty_input(spark):
    assert scan_licences(table(spark, [])).collect() == []
