"""Language identification by Bayesian fusion of text, markup, URL and host signals.

The posterior is proportional to:

    P(language | host) * P(text | language) * P(declared | language) * P(suffix | language)

The text likelihood comes from a naive Bayes model over byte trigrams. The host prior is the language
distribution of the host's other texts, with hierarchical shrinkage towards the domain, the suffix
(top-level domain) and finally the whole corpus. The text likelihood therefore dominates for long
texts, even when the markup is wrong, while short texts depend more on the prior.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    exp,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    row_number,
    rtrim,
    sha2,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.steps import materialise_step, unique_column_name
from tillhouse.llm.words import iter_slices, text_bytes
from tillhouse.operators.joins import join_dimension
from tillhouse.workspace import release

# Language code for text that has no letters or matches no known language.
UNKNOWN_LANGUAGE = "und"

# Maximum number of labelled texts per language used to fit the model.
SAMPLES_PER_LANGUAGE = 1000
# Maximum number of languages whose weights (256 kB each) are broadcast in one pass over the texts.
LANGUAGES_PER_PASS = 128

# Probability that the declared language, or the language implied by a country-code suffix, is correct.
DECLARED_RELIABILITY = 0.9
SUFFIX_RELIABILITY = 0.7
# Pseudo-count, in texts, that each level of the hierarchy gives to its parent's prior.
PRIOR_STRENGTH = 5.0

# Country-code suffixes that have one dominant language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
    "us": "en",
}

_NUM_BUCKETS = 2**16
_SMOOTHING_WEIGHT = 0.01
# Each byte appears in three trigrams, which naive Bayes would otherwise count as independent observations.
_TRIGRAM_OVERLAP = 3
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_PRIOR_LEVELS = ("suffix", "domain", "host")

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.(?=[a-z]{2}$))?[^.]+)$"
_HTML_LANGUAGE_PATTERN = (
    r"""(?i)<html(?=\s)[^<>]*?[\s"'](?:xml:)?lang\s*=\s*["']?([a-z]{2,3})\b"""
)
_META_LANGUAGE_PATTERN = r"""(?i)<meta(?=\s[^<>]*?content-language)[^<>]*?[\s"']content\s*=\s*["']?([a-z]{2,3})\b"""
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        # As in a browser, unclosed scripts, styles and comments extend to the end of the page.
        r"<(script|style)(?=[\s>])[^<>]*+(?<!/)>.*?(?:</\1\s*>|\z)",
        r"<!--.*?(?:-->|\z)",
        # The contents of nav and footer elements are stripped only if the element is closed.
        r"<(nav|footer)(?=[\s>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>",
        r"<[a-z/!?][^<>]*>|&#?\w+;",
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Language codes (`UNKNOWN_LANGUAGE` first) and trigram counts (`seen`) per `language` and `bucket`."""

    languages: tuple[str, ...]
    counts: DataFrame

    def log_probabilities(self, languages: Sequence[str]) -> np.ndarray:
        """Return the smoothed log probability of every bucket for each of the given languages."""
        counts_table = self.counts.filter(col("language").isin(*languages)).toArrow()
        counts = np.zeros((len(languages), _NUM_BUCKETS))
        language_indices = pc.index_in(counts_table["language"], pa.array(languages))
        counts[language_indices.to_numpy(), counts_table["bucket"].to_numpy()] = (
            counts_table["seen"].to_numpy()
        )
        counts[np.equal(languages, UNKNOWN_LANGUAGE)] = 1
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return np.log(
            (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / _NUM_BUCKETS
        ).astype(np.float32)


def fit_language_model(
    labelled_df: DataFrame, per_language: int = SAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling the `per_language` ids with the lowest hashes per language.

    Every label becomes a class, and unlabelled rows are skipped. `UNKNOWN_LANGUAGE` has a uniform
    trigram distribution, so it is predicted when a text resembles no known language. Empty input
    yields a model with only that class.
    """
    label = _normalize_language_code(col("lang"))
    df = labelled_df.select(
        label.alias("language"), xxhash64("doc_id").alias("lot"), "text"
    )
    df = df.filter(~col("language").isin("", UNKNOWN_LANGUAGE))
    id_counts = materialise_step(
        df.groupBy("language").agg(approx_count_distinct("lot").alias("ids")), "labels"
    )

    # Prefilter by hash to about twice the sample size, so the window never sends a whole language to one task.
    candidates = join_dimension(df, id_counts, "language").filter(
        (col("lot") / 2.0**64 + 0.5) * col("ids") <= 2 * per_language + 50
    )
    hash_rank = row_number().over(Window.partitionBy("language").orderBy("lot"))
    lowest_hashes = candidates.select(
        "language", "lot", hash_rank.alias("number")
    ).filter(col("number") <= per_language)
    thresholds = materialise_step(
        lowest_hashes.groupBy("language").agg(F.max("lot").alias("limit")), "limits"
    )
    sample = (
        join_dimension(df, thresholds, "language", "inner")
        .filter("lot <= limit")
        .select("language", "text")
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["language"].dictionary_encode()
            for chunk in iter_slices(batch["text"]):
                buckets, bounds = _hash_trigrams(batch["text"][chunk])
                language_indices = np.repeat(
                    labels.indices[chunk].to_numpy().astype(np.int64), np.diff(bounds)
                )
                keys, key_counts = np.unique(
                    language_indices * _NUM_BUCKETS + buckets, return_counts=True
                )
                columns = [
                    labels.dictionary.take(keys // _NUM_BUCKETS),
                    keys % _NUM_BUCKETS,
                    key_counts,
                ]
                yield pa.record_batch(columns, ["language", "bucket", "seen"])

    counts = sample.mapInArrow(
        count_trigrams, "language string, bucket long, seen long"
    )
    counts = materialise_step(
        counts.groupBy("language", "bucket").agg(F.sum("seen").alias("seen")),
        "trigrams",
    )
    return LanguageModel(
        (UNKNOWN_LANGUAGE, *sorted(row.language for row in id_counts.collect())), counts
    )


def extract_page_signals(pages: DataFrame, *keep: str | Column) -> DataFrame:
    """Return the `keep` columns, then `text`, `host` and `declared` extracted from each page's `url` and `html`."""
    patterns = (_HTML_LANGUAGE_PATTERN, _META_LANGUAGE_PATTERN)
    declared = [
        nullif(regexp_extract("html", pattern, 1), lit("")) for pattern in patterns
    ]
    return pages.select(
        *keep,
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        regexp_extract("url", _HOST_PATTERN, 1).alias("host"),
        coalesce(*declared).alias("declared"),
    )


def extract_document_signals(documents: DataFrame, *keep: str | Column) -> DataFrame:
    """Return the `keep` columns, then each document's `text`, `source` as `host` and `lang` as `declared`."""
    return documents.select(
        *keep, "text", col("source").alias("host"), col("lang").alias("declared")
    )


def identify_languages(
    signals: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns, `language`, `confidence` and text-only prediction `text_language`.

    `signals` must have `text`, `host` and `declared` columns. Texts are not truncated. A text that is
    null or has no letters gets `UNKNOWN_LANGUAGE` with confidence 1. A declared language that is null
    or not in the model is ignored, and rows without a host share one prior. Duplicate rows are each
    counted and returned. Ties go to the first language in the model. Empty input returns no rows.
    """
    host = rtrim(lower(coalesce("host", lit(""))), lit("."))
    declared = _normalize_language_code(col("declared"))
    df = signals.select(
        struct(*keep).alias("kept"),
        "text",
        declared.alias("declared"),
        host.alias("host"),
    )
    df = _with_likelihoods(df, model)
    languages = lit(list(model.languages))
    suffix_languages = create_map(
        *[lit(code) for pair in SUFFIX_LANGUAGES.items() for code in pair]
    )
    last_host_labels = substring_index("host", ".", -3)
    df = df.withColumns(
        {
            "domain": regexp_extract(last_host_labels, _DOMAIN_PATTERN, 1),
            "suffix": when(
                col("host").contains("."), substring_index("host", ".", -1)
            ).otherwise(""),
            "own": _elementwise_product(
                col("by_text"),
                _signal_likelihoods(languages, col("declared"), DECLARED_RELIABILITY),
            ),
        }
    ).withColumn("vote", _normalize_probabilities(col("own")))

    suffix_likelihoods = _signal_likelihoods(
        languages, try_element_at(suffix_languages, col("suffix")), SUFFIX_RELIABILITY
    )
    scored_df = _with_priors(df, len(model.languages))
    scored_df = scored_df.withColumn(
        "posterior",
        _normalize_probabilities(
            _elementwise_product(
                _elementwise_product(col("own"), suffix_likelihoods), col("prior")
            )
        ),
    )

    def argmax_language(scores_col: str) -> Column:
        best_language = element_at(
            languages, array_position(scores_col, array_max(scores_col)).cast("int")
        )
        return when(col(scores_col).isNull(), UNKNOWN_LANGUAGE).otherwise(best_language)

    result_cols = {
        "language": argmax_language("posterior"),
        "confidence": coalesce(array_max("posterior"), lit(1.0)),
        "text_language": argmax_language("by_text"),
    }
    passthrough_cols = [
        col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in result_cols
    ]
    return scored_df.select(
        *passthrough_cols, *[column.alias(name) for name, column in result_cols.items()]
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Keep documents in a `wanted` language (default: any known language) and set `lang` to the prediction.

    If the model has no known languages, the input is returned unchanged.
    """
    if model.languages == (UNKNOWN_LANGUAGE,):
        return documents
    key_col = unique_column_name(documents, "key")
    language_col = unique_column_name(documents, "found")
    # Rows with identical signals get identical predictions, so a hash of the signals serves as the join key.
    keyed_df = documents.withColumn(
        key_col, unhex(sha2(to_json(struct("text", "source", "lang")), 256))
    )
    predictions = identify_languages(
        extract_document_signals(keyed_df, col(key_col).alias("key")),
        model,
        keep=["key"],
    )
    wanted = model.languages[1:] if wanted is None else wanted
    accepted = predictions.filter(
        col("language").isin(*wanted) & (col("confidence") >= min_confidence)
    )
    accepted = materialise_step(
        accepted.groupBy("key").agg(F.min("language")).toDF(key_col, language_col),
        "languages",
    )
    return (
        join_dimension(keyed_df, accepted, key_col, "inner")
        .withColumn("lang", col(language_col))
        .drop(key_col, language_col)
    )


def _with_priors(df: DataFrame, num_languages: int) -> DataFrame:
    """Add a leave-one-out `prior` from the other rows' votes at the corpus, suffix, domain and host levels."""

    def sum_votes(votes_col: str) -> Column:
        return array(
            *[
                coalesce(F.sum(col(votes_col)[i]), lit(0.0))
                for i in range(num_languages)
            ]
        )

    host_votes = materialise_step(
        df.groupBy(*_PRIOR_LEVELS).agg(sum_votes("vote").alias("host_votes")), "hosts"
    )
    (corpus_votes,) = host_votes.agg(sum_votes("host_votes")).first()
    level_votes = host_votes
    for level in _PRIOR_LEVELS[:-1]:
        level_votes = join_dimension(
            level_votes,
            host_votes.groupBy(level).agg(
                sum_votes("host_votes").alias(f"{level}_votes")
            ),
            level,
        )
    df = join_dimension(df, level_votes.drop(*_PRIOR_LEVELS[:-1]), "host")

    df = df.withColumn("prior", lit([1 / num_languages] * num_languages))
    for votes in (
        lit(corpus_votes),
        *[col(f"{level}_votes") for level in _PRIOR_LEVELS],
    ):
        other_votes = zip_with(
            votes, "vote", lambda total, row_vote: greatest(total - row_vote, lit(0.0))
        )
        df = df.withColumn(
            "prior",
            zip_with(
                other_votes,
                "prior",
                lambda count, parent_prior: count + PRIOR_STRENGTH * parent_prior,
            ),
        )
        df = df.withColumn("prior", _normalize_probabilities(col("prior")))
    return df


def _normalize_language_code(tag: Column) -> Column:
    """Return the lowercase primary subtag, e.g. `en` for `en`, `EN-gb` or ` en_US`."""
    return lower(regexp_extract(tag, r"^\s*([A-Za-z]*)", 1))


def _signal_likelihoods(
    languages: Column, observed: Column, reliability: float
) -> Column:
    """Return P(observed | language) for each language; uniform if `observed` is not in `languages`."""
    mismatch_likelihood = (1 - reliability) / greatest(size(languages) - 1, lit(1))
    return transform(
        languages,
        lambda language: when(language == observed, reliability).otherwise(
            mismatch_likelihood
        ),
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _normalize_probabilities(scores: Column) -> Column:
    return aggregate(
        scores,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(scores, lambda x: x / total),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and the offsets that delimit the texts."""
    space = pa.scalar(b" ", pa.large_binary())
    padded = pc.binary_join_element_wise(
        space, texts.cast(pa.large_binary()), space, space
    )
    data, bounds = text_bytes(padded, _LETTER_TRANSLATION_TABLE)
    letter_positions = np.flatnonzero(data != 32)
    byte_windows = np.ndarray(max(len(data) - 3, 0), "<u4", data, strides=(1,))
    trigrams = byte_windows[letter_positions - 1] << np.uint32(8)
    return (trigrams * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(
        np.intp
    ), np.searchsorted(letter_positions, bounds)


def _with_likelihoods(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with `by_text`, its likelihoods scaled to a maximum of 1, or null if it has no letters."""
    df = df.withColumn("logs", array().cast("array<double>"))
    *earlier_batches, last_batch = (
        model.languages[start : start + LANGUAGES_PER_PASS]
        for start in range(0, len(model.languages), LANGUAGES_PER_PASS)
    )

    def append_log_likelihoods(languages: Sequence[str]) -> DataFrame:
        return df.withColumn(
            "logs", concat("logs", _make_log_likelihood_udf(model, languages)("text"))
        )

    def to_relative_likelihoods(max_log_likelihood: Column) -> Column:
        return transform(
            "logs", lambda x: exp((x - max_log_likelihood) / _TRIGRAM_OVERLAP)
        )

    for languages in earlier_batches:
        previous_df, df = df, materialise_step(
            append_log_likelihoods(languages), "evidence"
        )
        release(previous_df)
    text_likelihoods = aggregate(
        "logs", lit(-np.inf), lambda acc, x: greatest(acc, x), to_relative_likelihoods
    )
    likelihoods_df = materialise_step(
        append_log_likelihoods(last_batch)
        .withColumn("by_text", text_likelihoods)
        .drop("text", "logs"),
        "evidence",
    )
    release(df)
    return likelihoods_df


def _make_log_likelihood_udf(
    model: LanguageModel, languages: Sequence[str]
) -> Callable[[str], Column]:
    broadcast_weights = model.counts.sparkSession.sparkContext.broadcast(
        model.log_probabilities(languages)
    )

    def compute_log_likelihoods(texts: pa.Array) -> pa.Array:
        weights = broadcast_weights.value
        scores = np.zeros((len(texts), len(weights)))
        has_no_letters = np.ones(len(texts), bool)
        for chunk in iter_slices(texts):
            buckets, bounds = _hash_trigrams(texts[chunk])
            has_no_letters[chunk] = np.diff(bounds) == 0
            row_indices = np.flatnonzero(~has_no_letters[chunk])
            for language_index, language_weights in enumerate(
                weights if len(row_indices) else []
            ):
                scores[chunk.start + row_indices, language_index] = np.add.reduceat(
                    language_weights[buckets], bounds[row_indices], dtype=np.float64
                )
        offsets = pa.array(np.arange(len(texts) + 1) * len(weights), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, scores.ravel(), mask=pa.array(has_no_letters)
        )

    return arrow_udf(compute_log_likelihoods, "array<double>")
