"""Tests for conversation repair. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.building import NO_COALESCE_CONF
from tests.llm.corpus import sort_rows, generate_text, collect_sorted_tuples
from tests.llm.dialogues import VALID_ROLE_PATTERN, reference_repair
from tillhouse.llm.conversations import repair_conversations
from tillhouse.llm.turn_edits import EditCosts, TurnEditor

SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = (
    "row",
    "rows",
    "said",
    "fault",
    "segment",
    "audit",
    "cost",
    "entry",
)

EDGE_CASE_ROWS = [
    (-1, None, None, None),
    (-2, 0, "system", "Be brief."),
    (-3, None, "assistant", "Second."),
    (-3, None, "assistant", "First."),
    (-3, 5, "user", "Same?  \n"),
    (-3, 5, "user", "Same?  \n"),
    (-3, 9, "", "日本語。"),
    (-4, 2**62, "user", generate_text(1, 60_000) + "!"),
    (-4, -7, "User", " \t\n\v\f\r"),
    (-4, 0, "agent", "No-break space.\xa0"),
    (None, 1, "user", "Who am I?"),
    (None, 2, "tool", "Nobody."),
]


def create_conversations_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def generate_conversation_rows(seed: int, conv_id: int, num_rows: int) -> list[tuple]:
    """Generate runs of rows with the same role and fault, with gaps and ties in the turn numbers."""
    rng, rows, turn = random.Random(seed), [], 0
    while len(rows) < num_rows:
        role = rng.choice(["user", "user", "assistant", "assistant", "system", "tool"])
        suffix = rng.choice("..?! ")
        for _ in range(rng.choice([1, 1, 1, 2, 3, 11])):
            turn += rng.choice([0, 1, 1, 1, 3])
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    rng.choice(
                        ["", f"Again{suffix}", *[f"Line {len(rows)}{suffix}"] * 8]
                    ),
                )
            )
    return rows[:num_rows]


def assert_matches_reference_repair(repair, rows: list[tuple]) -> None:
    rows_by_conv_id = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv_id[conv_id].append(row)
    expected = {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in rows_by_conv_id.items()
    }
    assert collect_sorted_tuples(repair.report()) == sort_rows(
        (conv_id, *metrics) for conv_id, (metrics, _) in expected.items()
    )
    expected_turns = [
        (conv_id, index, *turn)
        for conv_id, (_, turns) in expected.items()
        for index, turn in enumerate(turns)
    ]
    assert collect_sorted_tuples(
        repair.turns(), "conv_id", "turn", "role", "text"
    ) == sort_rows(expected_turns)


def test_editor_matches_brute_force_search():
    editor = TurnEditor(EditCosts())
    insertions = [("", 0, ""), ("I", 2, "u"), ("I", 2, "a")]
    for symbols in (
        s
        for length in range(4)
        for s in product(["s-", "u-", "a-", "?-", "ut", "at", "ub"], repeat=length)
    ):
        choices = []
        for role_code, fault in symbols:
            penalty = fault == "t"
            retaining_edits = (
                []
                if fault == "b"
                else [
                    ("K", penalty, role_code),
                    ("R", 2 + penalty, "u"),
                    ("R", 2 + penalty, "a"),
                ]
            )
            choices += [insertions, [("D", 3, ""), *retaining_edits]]
        repairs = (
            list(zip(*edits))
            for edits in product(*choices, [*insertions, ("II", 4, "ua")])
        )
        valid_repairs = [
            (costs, audit)
            for audit, costs, roles in repairs
            if VALID_ROLE_PATTERN.fullmatch("".join(roles))
        ]
        expected = min((sum(costs), "".join(audit)) for costs, audit in valid_repairs)
        path = editor.cheapest(
            "".join(s[0] for s in symbols), "".join(s[1] for s in symbols)
        )
        assert (path.cost, path.audit) == expected


def test_long_run_needs_logarithmic_number_of_matrix_powers():
    editor = TurnEditor(EditCosts())
    num_rows = 1_000_001
    path = editor.cheapest("u" * num_rows, "-" * num_rows)
    assert (path.cost, path.audit) == (num_rows + 1, "KI" + "KR" * (num_rows // 2))
    assert editor._power.cache_info().currsize == num_rows.bit_length()
    assert editor._unroll.cache_info().currsize < 200


def test_repair_matches_hand_computed_values(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Anyone?"),
        (1, 5, "user", " "),
        (1, 6, "user", "Hello to you!"),
        (1, 7, "user", "Well"),
    ]
    repair = repair_conversations(create_conversations_df(spark, rows))
    assert collect_sorted_tuples(repair.report()) == [(1, 2, 1, 1, 1, 5, 11, "KKDRDKR")]
    expected_transcript = "system:Be kind.\nuser:Hello?\nassistant:Anyone?\nuser:Hello to you!\nassistant:Well"
    assert collect_sorted_tuples(repair.transcripts(), "lines") == [
        (expected_transcript,)
    ]
    assert collect_sorted_tuples(repair.turns(), "turn", "edit", "original_turn")[
        2:
    ] == [(2, "R", 4), (3, "K", 6), (4, "R", 7)]


def test_custom_edit_costs_are_applied_and_validated():
    assert TurnEditor(EditCosts(rerole=9, delete=5)).cheapest("suuu", "--t-")[:2] == (
        "KKIKIKI",
        7,
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)


@pytest.mark.parametrize("segment_bytes", [2**20, 700, 1])
def test_repair_is_independent_of_segment_boundaries(spark, settings, segment_bytes):
    settings(NO_COALESCE_CONF)
    rows = [
        row
        for conv_id in range(60)
        for row in generate_conversation_rows(conv_id, conv_id, conv_id % 20)
    ]
    rows += generate_conversation_rows(99, 99, 400) + EDGE_CASE_ROWS
    random.Random(0).shuffle(rows)
    assert_matches_reference_repair(
        repair_conversations(
            create_conversations_df(spark, rows), segment_bytes=segment_bytes
        ),
        rows,
    )


def test_large_conversation_of_duplicates_is_split_across_tasks(spark, settings):
    settings(NO_COALESCE_CONF)
    duplicates_df = spark.range(40_000).selectExpr(
        "'chat' as conv_id", "0 as turn", "'user' as role", "'Hi.' as text"
    )
    repair = repair_conversations(duplicates_df)
    assert repair.segments.agg(F.max(size("rows"))).first()[0] < 8_000
    assert collect_sorted_tuples(repair.report(), "duplicate", "audit") == [
        (39_999, "K" + "D" * 39_999 + "I")
    ]


def test_empty_input_returns_empty_output(spark):
    repair = repair_conversations(create_conversations_df(spark, []))
    assert repair.report().collect() == repair.turns().collect() == []
