"""Schema, loaders and training data preparation for forest cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models.training import TrainingSet
from statloom.operators.reshape import all_not_null, drop_null_rows
from statloom.operators.splits import split_random
from statloom.sources.delimited import read_delimited
from statloom.sources.tables import read_table

KEY = "cell_id"
NUMERIC_COLUMNS = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_firepoints",
)
CATEGORICAL_COLUMNS = ("wilderness_area", "soil_type")
FEATURES = (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
LABEL = "cover_type"

CELL_SCHEMA = ", ".join(
    [
        f"{KEY} bigint",
        *(f"{name} int" for name in NUMERIC_COLUMNS),
        f"wilderness_area string, soil_type int, {LABEL} int",
    ]
)

# The documented cover types and range of soil types.
COVER_TYPES = (1, 2, 3, 4, 5, 6, 7)
SOIL_RANGE = (1, 40)

TRAIN_FRACTION = 0.8


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``forest_cells`` table."""
    return read_table(spark, data_dir, "forest_cells", CELL_SCHEMA)


def load_cell_files(spark: SparkSession, path: str) -> DataFrame:
    """Load cells from tab-separated files with a header, using ``CELL_SCHEMA``.

    The ``valid`` column flags rows that have no nulls and are within the documented ranges.
    """
    cells = read_delimited(spark, path, CELL_SCHEMA, separator="\t")
    in_range = F.col("soil_type").between(*SOIL_RANGE) & F.col(LABEL).isin(*COVER_TYPES)
    return cells.withColumn("valid", all_not_null(cells.columns) & in_range)


def filter_labelled_cells(cells: DataFrame) -> DataFrame:
    """Keep cells with no null features and a valid cover type."""
    return drop_null_rows(cells, FEATURES).filter(F.col(LABEL).isin(*COVER_TYPES))


def split_cells(cells: DataFrame) -> DataFrame:
    """Return the labelled cells with a deterministic ``split`` shared by all classifiers."""
    return split_random(filter_labelled_cells(cells), KEY, TRAIN_FRACTION)


def build_training_set(train: DataFrame) -> TrainingSet:
    """Build a training set with a feature encoding shared by the logistic and tree classifiers."""
    return TrainingSet.prepare(train, KEY, LABEL, FEATURES, CATEGORICAL_COLUMNS)
