"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "size",
    "row",
    "key",
    "unit",
    "copies",
    "digest",
    "first_id",
    "node",
    "label",
    "found",
    "shard",
    "slot",
    "length",
    "offset",
    "weight",
    "host",
    "language",
    "secrets",
    "block",
    "rank",
    "score",
    "fingerprint_steps",
)

_SYLLABLES = {
    "en": "th er in the and ing ou st wh ly ed of",
    "de": "sch ei ch ung ü ge ver keit zu lich ö ie",
    "es": "ción ñ os as que do ó ar rr es la para",
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the syllables of the given language."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spark_xxhash64(*values: bytes) -> int:
    """Compute Spark's `xxhash64` as an unsigned integer. Each value's hash seeds the next."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


LONG_TEXT = generate_text(7, 60_000)

EDGE_CASE_ROWS = [
    row(9001, None),
    row(9002, ""),
    row(9003, " \t\n\v\f\r"),
    row(9004, "one", None, None),
    row(9005, "ÉÀ İß 😀 日本語 é \x1c\x85 " + "x" * 100, "fr", "é"),
    row(9006, LONG_TEXT),
    row(9007, generate_text(8, 30)),
    row(9007, generate_text(8, 30)),
    row(9007, generate_text(9, 30)),
    row(None, generate_text(10, 30)),
    row(-(2**62), generate_text(11, 12), source=""),
    (None, None, None, None, None),
]


def table(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    documents = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    return (
        documents.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        if add_conflicting_columns
        else documents
    )


def write_documents(spark: SparkSession, data_dir, rows: list[tuple]) -> str:
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(record) for record in df.select(*columns or df.columns).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
