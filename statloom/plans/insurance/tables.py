"""Schema, loaders and training data preparation for member records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.models.training import TrainingSet
from statloom.operators.reshape import all_not_null
from statloom.operators.splits import split_exact
from statloom.sources.delimited import read_delimited
from statloom.sources.tables import read_table

MEMBER_SCHEMA = (
    "member_id bigint, age int, sex string, bmi double, children int, smoker string, "
    "region string, charges double"
)
KEY = "member_id"
PREDICTORS = ("age", "sex", "bmi", "children", "smoker", "region")
CATEGORICAL_COLUMNS = ("sex", "smoker", "region")

# Charges are right-skewed, so the models use a log-transformed target.
TARGET = "log_charges"
NUMERIC_COLUMNS = ("age", "bmi", "children", "charges", TARGET)

TRAIN_FRACTION = 0.7


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all members and add ``log_charges``, which is null unless charges are positive."""
    return _with_target(read_table(spark, data_dir, "insurance_members", MEMBER_SCHEMA))


def load_member_files(spark: SparkSession, path: str) -> DataFrame:
    """Load members from CSV files with a header, returning the same schema as :func:`load_members`.

    The ``charges`` column is optional, since files of unbilled members may omit it.
    """
    raw_members = read_delimited(spark, path, texts=CATEGORICAL_COLUMNS)
    if "charges" not in map(str.lower, raw_members.columns):
        raw_members = raw_members.withColumn("charges", F.lit(None))
    typed_cols = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(MEMBER_SCHEMA)
    )
    return _with_target(raw_members.select(*typed_cols))


def is_valid_member() -> Column:
    """Return a predicate matching members with no null predictors and positive charges."""
    return all_not_null(PREDICTORS) & (F.col("charges") > 0)


def filter_valid_members(members: DataFrame) -> DataFrame:
    """Return the members that are valid for model training."""
    return members.filter(is_valid_member())


def split_members(members: DataFrame) -> DataFrame:
    """Assign valid members to a deterministic train/test ``split`` shared by all models."""
    return split_exact(filter_valid_members(members), KEY, TRAIN_FRACTION)


def build_training_set(train: DataFrame) -> TrainingSet:
    """Build the training set for the tree and forest models."""
    return TrainingSet.prepare(train, KEY, TARGET, PREDICTORS, CATEGORICAL_COLUMNS)


def _with_target(members: DataFrame) -> DataFrame:
    return members.withColumn(TARGET, F.log("charges"))
