"""Repair conversations so that user and assistant turns alternate after at most one system message.

Faults are detected with joins. Rows are then range-partitioned evenly, sorted and split into
*segments* of bounded size, which are edited independently (see `turn_edits`). Most segments are a
complete conversation. For a segment at a slice boundary, the minimum cost between each pair of states
is computed first, and these small summaries determine its entry and goal states. As a result, no task
needs to load an entire conversation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    right,
    rtrim,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm import turn_edits
from tillhouse.llm.steps import (
    WORD_PATTERN,
    materialise_step,
    text_digest,
    text_or_empty,
)
from tillhouse.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    START,
    STATES,
    TRUNCATED,
    EditCosts,
    TurnEditor,
)
from tillhouse.llm.words import SLICE_BYTES, iter_slices
from tillhouse.operators.joins import join_dimension
from tillhouse.workspace import release

FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
SENTENCE_TERMINATORS = (".", "!", "?")

_WHITESPACE = " \t\n\v\f\r"
# Spark collects sort key samples on the driver to compute range bounds, so the key uses only a text prefix.
_SORT_PREFIX_LENGTH = 48
_INVALID_TRANSITION_PATTERN = "(?!su|ua|au).(?=.)"

_PATH_TYPE = pa.struct(
    [
        ("entry", pa.int64()),
        ("goal", pa.int64()),
        ("cost", pa.int64()),
        ("turns", pa.int64()),
    ]
)
_PLAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("segment", "entry", "goal", "turns_before")]
)
_STEP_TYPE = pa.struct(
    [("edit", pa.string()), ("source", pa.int32()), ("role", pa.string())]
)
_EDITS_TYPE = pa.struct(
    [("audit", pa.string()), ("cost", pa.int64()), ("steps", pa.list_(_STEP_TYPE))]
)


@dataclass(frozen=True)
class RepairResult:
    """The result of `repair_conversations`."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired rows: `conv_id`, `turn` (consecutive from 0), `role`, `text`, `edit` and `original_turn`."""
        exploded_df = self.segments.select(
            "conv_id", "turns_before", posexplode("repaired")
        )
        return exploded_df.select(
            "conv_id", (col("turns_before") + col("pos")).alias("turn"), "col.*"
        )

    def transcripts(self) -> DataFrame:
        """Format the repaired turns as `role:text` lines, returning `conv_id`, an increasing `part` and its `lines`."""
        lines = transform(
            "repaired", lambda turn: concat(turn.role, lit(":"), turn.text)
        )
        non_empty_df = self.segments.filter(size("repaired") > 0)
        return non_empty_df.select(
            "conv_id",
            col("segment").alias("part"),
            array_join(lines, "\n").alias("lines"),
        )

    def report(self) -> DataFrame:
        """Return the fault counts, repair `cost` and `audit` string for each conversation.

        `gaps` counts missing turn numbers between the first and last turn. `blank`, `duplicate` and
        `truncated` count the rows with each fault, and `illegal` counts invalid role transitions between
        adjacent rows. The audit string has one letter per edit, so it takes about one byte per row.
        """
        turn_numbers = array_compact(col("rows.turn"))
        segment_summary = struct(
            *["segment", "audit", "initials"],
            array_min(turn_numbers).alias("first"),
            array_max(turn_numbers).alias("last"),
        )
        totals_df = self.segments.groupBy("conv_id").agg(
            sort_array(collect_list(segment_summary)).alias("parts"),
            F.sum(size(array_distinct(turn_numbers))).alias("numbers"),
            *[
                F.sum(regexp_count("faults", lit(code))).alias(name)
                for name, code in FAULT_CODES.items()
            ],
            F.sum("cost").alias("cost"),
        )
        overlap_count = size(
            F.filter(
                "parts",
                lambda part, index: part["first"] == get("parts", index - 1)["last"],
            )
        )
        turn_span = (
            array_max("parts.last").cast("decimal(20)") - array_min("parts.first") + 1
        )
        return totals_df.select(
            "conv_id",
            coalesce(turn_span - col("numbers") + overlap_count, lit(0))
            .try_cast("long")
            .alias("gaps"),
            *FAULT_CODES,
            regexp_count(
                array_join("parts.initials", ""), lit(_INVALID_TRANSITION_PATTERN)
            )
            .cast("long")
            .alias("illegal"),
            "cost",
            array_join("parts.audit", "").alias("audit"),
        )


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = SLICE_BYTES
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation's role initials match `(s?(ua)+)?`.

    `df` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Each row is assigned
    the first fault that applies: *blank* (no words), *duplicate* (same role and text as an earlier row)
    or *truncated* (no sentence terminator at the end). A row is kept, relabelled as user or assistant,
    or deleted; blank and duplicate rows are always deleted. Empty turns may be inserted anywhere. Cost
    ties are broken by the audit string that sorts first in ASCII order.

    Rows are ordered by turn, nulls first, then by role, text prefix and hash, so a repeated row is
    flagged as a duplicate. A null text is blank, a null role matches none of the three roles, and rows
    with a null ID form a single conversation. Texts and conversations may be of any length. Empty
    input returns no rows.
    """
    turns_df = df.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        monotonically_increasing_id().alias("row"),
    )
    turns_df = materialise_step(
        turns_df.withColumn(
            "said", text_digest(to_json(struct("conv_id", "role", "text")))
        ),
        "turns",
    )
    segments_df = materialise_step(
        _build_segments(_with_faults(turns_df), segment_bytes), "segments"
    )
    release(turns_df)

    boundary_df = segments_df.filter("at_cut")
    planned_df = boundary_df.join(_plan_segment_states(boundary_df, costs), "segment")
    segments_df = segments_df.filter("not at_cut").unionByName(
        planned_df, allowMissingColumns=True
    )
    return RepairResult(
        _apply_edits(segments_df.fillna({"entry": START, "turns_before": 0}), costs)
    )


def _with_faults(df: DataFrame) -> DataFrame:
    digest_counts_df = df.groupBy("said").agg(
        count("*").alias("rows"), F.min(struct("turn", "row")).alias("first")
    )
    duplicates_df = digest_counts_df.filter(col("rows") > 1).select(
        "said", col("first.row").alias("first_row")
    )
    last_character = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(~col("text").rlike(WORD_PATTERN), BLANK)
        .when(col("row") != col("first_row"), DUPLICATE)
        .when(~last_character.isin(*SENTENCE_TERMINATORS), TRUNCATED)
        .otherwise(turn_edits.SOUND)
    )
    return join_dimension(
        df, materialise_step(duplicates_df, "repeated"), "said"
    ).withColumn("fault", fault)


def _build_segments(df: DataFrame, segment_bytes: int) -> DataFrame:
    """Split each conversation into segments with increasing IDs, encoding each row's role and fault as one letter each."""
    sort_keys = [
        "conv_id",
        "turn",
        "role",
        substring("text", 1, _SORT_PREFIX_LENGTH),
        xxhash64("said"),
        "row",
    ]
    fields = ["turn", "role", "text", "fault"]

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], segment_bytes):
                runs = pc.run_end_encode(batch["conv_id"][row_slice])
                offsets = np.append(np.int32(0), runs.run_ends.to_numpy())
                segment_rows = pa.ListArray.from_arrays(
                    offsets,
                    pa.StructArray.from_arrays(batch[row_slice].columns[1:], fields),
                )
                is_boundary = np.isin(
                    np.arange(len(segment_rows)), [0, len(segment_rows) - 1]
                )
                yield pa.record_batch(
                    [runs.values, is_boundary, segment_rows],
                    ["conv_id", "at_cut", "rows"],
                )

    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("conv_id", *fields)
    )
    schema = f"""conv_id {df.schema["conv_id"].dataType.simpleString()}, at_cut boolean,
        rows array<struct<turn: long, role: string, text: string, fault: string>>"""

    def get_role_initial(role: Column) -> Column:
        return when(role.substr(1, 1).isin(*"sua"), role.substr(1, 1)).otherwise("?")

    return sorted_df.mapInArrow(split_into_segments, schema).withColumns(
        {
            "segment": monotonically_increasing_id(),
            "initials": array_join(transform("rows.role", get_role_initial), ""),
            "faults": array_join("rows.fault", ""),
        }
    )


def _plan_segment_states(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Find each segment's `entry` and `goal` states on its conversation's optimal path; the last goal is null."""

    def compute_segment_paths(initials: pa.Array, faults: pa.Array) -> pa.Array:
        """Return each segment's minimum-cost path between every pair of states, sorted by audit string."""
        editor, results = TurnEditor(costs), []
        for symbols in zip(initials.to_pylist(), faults.to_pylist()):
            paths = [
                (editor.cheapest(*symbols, entry, goal), entry)
                for entry in STATES
                for goal in STATES
            ]
            paths = sorted((path, entry) for path, entry in paths if path)
            results.append(
                [
                    (entry, path.state, path.cost, len(path.audit.replace(DELETE, "")))
                    for path, entry in paths
                ]
            )
        return pa.array(results, pa.list_(_PATH_TYPE))

    def plan_conversation(conversation: pa.Table) -> pa.Table:
        segments = conversation.sort_by("segment").to_pylist()
        remaining_costs = [costs.of_ending()]

        def total_cost(path: dict) -> float:
            return path["cost"] + remaining_costs[-1][path["goal"]]

        def get_paths_from(segment: dict, state: int) -> list[dict]:
            return [path for path in segment["ways"] if path["entry"] == state]

        for segment in reversed(segments):
            remaining_costs.append(
                [
                    min(
                        map(total_cost, get_paths_from(segment, state)),
                        default=math.inf,
                    )
                    for state in STATES
                ]
            )
        plans, state, turn_offset = [], START, 0
        for segment in segments:
            remaining_costs.pop()
            best_path = min(get_paths_from(segment, state), key=total_cost)
            plans.append(
                {
                    "segment": segment["segment"],
                    "entry": state,
                    "goal": best_path["goal"],
                    "turns_before": turn_offset,
                }
            )
            state, turn_offset = best_path["goal"], turn_offset + best_path["turns"]
        plans[-1]["goal"] = None
        return pa.Table.from_pylist(plans, _PLAN_SCHEMA)

    paths_udf = arrow_udf(
        compute_segment_paths,
        "array<struct<entry: long, goal: long, cost: long, turns: long>>",
    )
    summaries_df = segments_df.select(
        "conv_id", "segment", paths_udf("initials", "faults").alias("ways")
    )
    plans_df = summaries_df.groupBy("conv_id").applyInArrow(
        plan_conversation, "segment long, entry long, goal long, turns_before long"
    )
    return materialise_step(plans_df, "plans")


def _apply_edits(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's `audit`, `cost` and `repaired` turns. The UDF receives only codes and states, not text."""

    def compute_edits(
        initials: pa.Array, faults: pa.Array, entries: pa.Array, goals: pa.Array
    ) -> pa.Array:
        editor, results = TurnEditor(costs), []
        for role_codes, fault_codes, entry, goal in zip(
            *(column.to_pylist() for column in (initials, faults, entries, goals))
        ):
            path = editor.cheapest(role_codes, fault_codes, entry, goal)
            results.append(
                (path.audit, path.cost, list(_steps(path.audit, role_codes, entry)))
            )
        return pa.array(results, _EDITS_TYPE)

    def build_turn(step: Column) -> Column:
        source_row = get("rows", step.source)
        return struct(
            coalesce(step.role, source_row.role).alias("role"),
            coalesce(source_row.text, lit("")).alias("text"),
            step.edit.alias("edit"),
            source_row.turn.alias("original_turn"),
        )

    edits_udf = arrow_udf(
        compute_edits,
        "audit string, cost long, steps array<struct<edit: string, source: int, role: string>>",
    )
    edited_df = segments_df.withColumn(
        "edits", edits_udf("initials", "faults", "entry", "goal")
    )
    repaired = transform("edits.steps", build_turn).alias("repaired")
    return edited_df.select(*segments_df.columns, "edits.audit", "edits.cost", repaired)


def _steps(
    audit: str, initials: str, state: int
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield each repaired turn's edit, source row index (None if inserted) and new role (None if kept)."""
    row_index = 0
    for edit in audit:
        if edit != DELETE:
            role = None if edit == KEEP else turn_edits.expected_role(state)
            yield edit, None if edit == INSERT else row_index, role
            state = turn_edits.next_state(state, role or initials[row_index])
        row_index += edit != INSERT
