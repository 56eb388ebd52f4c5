"""Category prediction for unlabelled menu items, using a naive Bayes classifier."""

import logging
import unicodedata

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from tillhouse.functions.text import empty_to_null, parse_flag, parse_number, strip
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.tables import read_table
from tillhouse.workspace import materialise, new_folder

log = logging.getLogger(__name__)

# Labelled items whose id is a multiple of this are held out for evaluation.
HOLDOUT_MODULUS = 5

TRAINING = "training"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"

# Feature hashing keeps the model size fixed without dropping any tokens.
NUM_FEATURES = 2**18
SMOOTHING = 0.001

ACCURACY_TABLE = "holdout_accuracy"

# Translation table from non-ASCII Latin letters to their unaccented forms.
_ACCENTED = "".join(map(chr, range(0xC0, 0x250)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def _feature_tokens() -> Column:
    """Build tokens from the name's words, its last word (usually the dish), dietary flags and price bucket."""
    # Strip accents in both forms: precomposed letters and combining marks.
    normalised_name = regexp_replace(
        translate(lower("name"), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    words = coalesce(regexp_extract_all(normalised_name, lit(r"\p{L}+"), 0), array())
    attributes = {
        "dish": try_element_at(words, lit(-1)),
        "vegan": parse_flag(col("is_vegan")),
        "gluten_free": parse_flag(col("is_gluten_free")),
        "price": floor(log2(parse_number(col("price"))) * 2),
    }
    attribute_tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in attributes.items()
    ]
    return array_union(words, array(*attribute_tokens))


def predict_categories(menu_items: DataFrame) -> DataFrame:
    """Return a `predicted_category` for each holdout or unlabelled item; null if there is no training data."""
    label = empty_to_null(lower(strip(col("category"))))
    role = (
        when(label.isNull(), UNLABELLED)
        .when(col("id") % HOLDOUT_MODULUS == 0, HOLDOUT)
        .otherwise(TRAINING)
    )
    items = menu_items.select(
        col("id").alias("menu_item_id"),
        role.alias("role"),
        label.alias("label"),
        _feature_tokens().alias("clues"),
    )
    items = materialise(items, "items")
    training_items = items.filter(col("role") == TRAINING)
    inference_items = items.filter(col("role") != TRAINING)
    if training_items.isEmpty():
        return inference_items.drop("clues").withColumn(
            "predicted_category", lit(None).cast("string")
        )

    stages = [
        StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="clues", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(labelCol="class", smoothing=SMOOTHING),
    ]
    indexer, vectoriser, classifier = Pipeline(stages=stages).fit(training_items).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    predictions = label_decoder.transform(
        classifier.transform(vectoriser.transform(inference_items))
    )
    return predictions.select("menu_item_id", "role", "label", "predicted_category")


def holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the holdout set, or None if it is empty."""
    is_correct = col("label").eqNullSafe(col("predicted_category")).cast("int")
    return predictions.filter(col("role") == HOLDOUT).agg(avg(is_correct)).first()[0]


def fill_menu_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the missing categories and write the model's holdout accuracy to a table."""
    predictions = predict_categories(read_table(spark, data_dir, "menu_items"))
    accuracy = holdout_accuracy(predictions)
    warehouse = ParquetWarehouse(spark, output_dir or new_folder(spark, "categories"))
    warehouse.replace(
        ACCURACY_TABLE,
        spark.range(1).select(lit(accuracy).cast("double").alias("accuracy")),
    )
    log.info(
        "accuracy on held-out menu items: %s, stored in %s", accuracy, warehouse.root
    )
    return predictions
