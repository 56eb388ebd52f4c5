import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    row,
    table,
    collect_sorted_tuples,
    write_documents,
)
from tillhouse.llm.packing import SEQUENCE_CAPACITY, TOKENIZER_FILE, build_sequences
from tillhouse.llm.steps import DOCUMENT_COLUMNS, materialise_step


def test_each_stage_applies_its_transformation(spark):
    clean_rows = [
        row(n, generate_text(n, 60, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    dirty_rows = [
        row(100, clean_rows[0][1]),
        row(101, clean_rows[1][1] + " mehr", "de"),
        row(102, "1234 5678 ????"),
        # Dummy password, not a real credential.
        row(103, generate_text(103, 40) + " password=made-up-123", source="s0"),
    ]
    df = table(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        df = materialise_step(stage(spark, df, ""), name)
        stage_outputs[name] = df.collect()
        assert name == "packing" or tuple(df.columns) == DOCUMENT_COLUMNS

    def count_ids(name: str) -> Counter:
        return Counter(r.doc_id for r in stage_outputs[name])

    assert set(count_ids("language_id")) >= {
        *range(40),
        100,
        101,
        103,
        9006,
        9007,
        None,
    }
    assert not {102, 9001, 9002, 9003} & set(count_ids("language_id"))
    assert count_ids("language_id") - count_ids("near_duplicates") == {
        100: 1,
        101: 1,
        9007: 1,
    }
    redacted_rows = set(stage_outputs["secrets"]) - set(
        stage_outputs["near_duplicates"]
    )
    assert [(r.doc_id, r.text[-17:]) for r in redacted_rows] == [
        (103, "password=<SECRET>")
    ]
    assert set(stage_outputs["mixing"]) <= set(stage_outputs["secrets"]) and set(
        Counter(stage_outputs["mixing"]).values()
    ) <= {1, 2}
    assert count_ids("mixing").total() > count_ids("secrets").total()
    assert Counter(
        r.doc_id for r in stage_outputs["packing"] if r.piece == 0
    ) == count_ids("mixing")

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    expected, actual = Counter(), Counter()
    for r in stage_outputs["mixing"]:
        tokens = (*tokenizer.encode(r.text, add_special_tokens=False).ids, 0)
        expected.update(
            (r.doc_id, tokens[start : start + SEQUENCE_CAPACITY])
            for start in range(0, len(tokens), SEQUENCE_CAPACITY)
        )
    for r in build_sequences(df).collect():
        actual.update(
            zip(
                r.doc_ids,
                map(tuple, np.split(np.frombuffer(r.ids, "<u4"), r.offsets[1:])),
            )
        )
    assert actual == expected


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, write_documents(spark, tmp_path, []))
        )
        == []
    )
