"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialised as Parquet before the next one
starts, so losing an executor recomputes at most part of one stage. All but the last return documents.
Every stage processes texts of any length without truncation, ignores extra columns, accepts nulls
and duplicate rows, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import languages, mixing, packing, similarity
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.steps import DOCUMENT_COLUMNS, read_corpus_table, materialise_step
from tillhouse.workspace import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an unknown or ambiguous language, and set `lang` on the rest.

    The language model is fitted on the labels in the stage's input. If there are no labels, all
    rows are kept. A text is ambiguous if it matches two languages equally well.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return languages.filter_by_language(docs, languages.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Texts without words are never treated as duplicates and are always kept.
    """
    return similarity.deduplicate_by_component(docs.select(*DOCUMENT_COLUMNS))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. All rows are kept, and clean texts are unchanged."""
    return redact_secrets(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight. Each appears zero, one or two times, with its original id.

    Ties in finish time between samples are broken by source, epoch and id.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every chunk of every row, including duplicates, with its token ids, sequence and offset.

    Only texts longer than a sequence are split. Chunks of equal length are assigned by a hash of their id.
    Use `packing.build_sequences` to concatenate the chunks of each sequence.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialise_step(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
