"""Learn sale versus rent from the other search fields and label unrecognised listing types.

Records are one per searchId, after the all-NULL and broker filters of the
load. Those whose listingType is exactly ``sale`` or ``rent`` are labelled;
a stable hash of searchId puts 80% of them in training and 20% in a
held-out set, on which accuracy is measured. A random forest (Spark MLlib,
trained distributed) then labels every record whose listingType is
anything else. Price bounds carry most of the signal: sale prices run from
tens of thousands to millions, rents from hundreds to low thousands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.operators.cleaning import drop_all_null_rows, keep_empty_array_rows, keep_null_rows
from searchlake.schemas import AMENITY_COLUMNS, SEARCH_COLUMNS

LABELS = ("sale", "rent")
NUMERIC_FEATURES = ["priceLow", "priceHigh", "livingAreaLow", "livingAreaHigh", "roomsLow", "roomsHigh"]


@dataclass(frozen=True)
class ListingTypeModel:
    model: PipelineModel
    held_out_accuracy: float
    held_out_rows: int


def classifier_records(search_logs: DataFrame) -> DataFrame:
    """One record per searchId passing the all-NULL and broker filters."""
    return (
        search_logs.dropDuplicates(["searchId"])
        .transform(drop_all_null_rows, SEARCH_COLUMNS)
        .transform(keep_null_rows, "brokerID")
        .transform(keep_empty_array_rows, "brokerIDs")
    )


def _features(records: DataFrame) -> DataFrame:
    """Numeric feature columns: missing numbers as -1 with a presence flag, flags as -1/0/1."""
    cols: list[Column] = [F.col("searchId"), F.col("listingType")]
    for c in NUMERIC_FEATURES:
        cols.append(F.coalesce(F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))), F.lit(-1.0)).alias(f"f_{c}"))
        cols.append(F.col(c).isNotNull().cast("double").alias(f"has_{c}"))
    for c in AMENITY_COLUMNS:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"f_{c}"))
    cols.append(F.coalesce(F.lower(F.trim(F.col("category"))), F.lit("")).alias("category_key"))
    cols.append(F.coalesce(F.array_size("areaIDs"), F.lit(-1)).cast("double").alias("f_areas"))
    return records.select(*cols)


def _held_out(searchId: Column) -> Column:
    return F.pmod(F.xxhash64(searchId), F.lit(10)) >= 8


def train_listing_type_model(records: DataFrame, seed: int = 7) -> ListingTypeModel:
    """Train on 80% of the labelled records and measure accuracy on the other 20%."""
    data = _features(records)
    labelled = data.where(F.col("listingType").isin(*LABELS)).withColumn(
        "label", (F.col("listingType") == F.lit("rent")).cast("double")
    )
    feature_cols = [c for c in data.columns if c.startswith(("f_", "has_"))] + ["category_idx"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category_key", outputCol="category_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=8, seed=seed),
    ])
    train = labelled.where(~_held_out(F.col("searchId")))
    test = labelled.where(_held_out(F.col("searchId")))
    model = pipeline.fit(train)
    scored = model.transform(test).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("prediction") == F.col("label")).cast("int")).alias("ok")
    ).first()
    accuracy = (scored["ok"] or 0) / scored["n"] if scored["n"] else 0.0
    return ListingTypeModel(model, accuracy, scored["n"])


def label_unknown_listing_types(records: DataFrame, trained: ListingTypeModel) -> DataFrame:
    """searchId and predictedType for records whose listingType is not exactly sale or rent."""
    unknown = _features(records).where(~F.col("listingType").isin(*LABELS) | F.col("listingType").isNull())
    predicted = trained.model.transform(unknown)
    return predicted.select(
        "searchId", F.when(F.col("prediction") == 1.0, F.lit("rent")).otherwise(F.lit("sale")).alias("predictedType")
    )


def label_listing_types(records: DataFrame, folder: str) -> DataFrame:
    """Train on the labelled records and label the others.

    Stores both results below ``folder``: the labels, and in ``accuracy`` how many held-out
    records there were and which share of them the model got right. The records are stored
    there too, since training reads them several times.
    """
    spark = records.sparkSession
    used = ["searchId", "listingType", "category", "areaIDs", *NUMERIC_FEATURES, *AMENITY_COLUMNS]
    records.select(*used).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    trained = train_listing_type_model(records)
    spark.createDataFrame(
        [(trained.held_out_accuracy, trained.held_out_rows)], "held_out_accuracy double, held_out_rows long"
    ).write.parquet(f"{folder}/accuracy")
    label_unknown_listing_types(records, trained).write.parquet(f"{folder}/labels")
    return spark.read.parquet(f"{folder}/labels")
