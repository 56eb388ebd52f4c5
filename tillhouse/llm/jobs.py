"""Jobs that run each operator on a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tillhouse.llm import (
    backoff,
    languages,
    mixing,
    neighbours,
    packing,
    repeats,
    sharding,
    similarity,
    whitening,
)
from tillhouse.llm.licence_scan import scan_licences
from tillhouse.llm.secret_scan import BASE_RULES, find_secrets
from tillhouse.llm.steps import read_corpus_table, text_or_empty

NUM_SHARDS = 24
# Vectors whose id is a multiple of this stride are used as queries.
QUERY_STRIDE = 20
# The integer that represents 0 in a quantised embedding.
ZERO_POINT = 1_000_000


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = _read_documents(spark, data_dir)
    return mixing.mix_sources(
        documents, mixing.assign_cyclic_weights(documents)
    ).report()


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return similarity.find_jaccard_components(_read_documents(spark, data_dir))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document. Each row has either a `page_id` or a `doc_id`."""
    documents = _read_documents(spark, data_dir)
    pages = read_corpus_table(spark, data_dir, "pages")
    signals = languages.extract_document_signals(documents, "doc_id").unionByName(
        languages.extract_page_signals(pages, "page_id"), allowMissingColumns=True
    )
    return languages.identify_languages(
        signals, languages.fit_language_model(documents), ["doc_id", "page_id"]
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base-rule matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licence phrases and labels. `score` is the highest phrase or notice coverage."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrase_score = (size("phrases") > 0).cast("double")
    return scan_licences(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(phrase_score, array_max("notices.coverage")).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(_read_documents(spark, data_dir))
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by byte size, so `grown_shard` is always null."""
    documents = _read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty().cast("binary"))
    )
    return sharding.assign_shards(documents, NUM_SHARDS, keep=["text_crc32"]).select(
        *["doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"],
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each query vector (see `QUERY_STRIDE`)."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using leave-one-out trigram counts from all other documents."""
    return backoff.score_documents(_read_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened value of each embedding for each leading component, with fit diagnostics."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = whitening.quantise(vectors, zero_point=ZERO_POINT)
    model = whitening.fit_whitening(vectors)
    whitened_df = model.apply(vectors).select(
        "vec_id", model.deviation(col("codes")).alias("deviation"), "whitened"
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("number", "whitened")
    ).select(
        "vec_id",
        (col("number") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained).cast("array<double>"), col("number")).alias(
            "explained"
        ),
        lit(whitening.identity_error(whitened_df))
        .cast("double")
        .alias("identity_error"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by passage deduplication, and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = repeats.remove_repeats(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
