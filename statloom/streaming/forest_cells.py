"""Predict the cover type of incoming forest cells with a saved decision tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models.class_tree import ClassificationTree
from statloom.plans.cover.classifiers import fit_cover_tree
from statloom.plans.cover.tables import CELL_SCHEMA, KEY, LABEL, filter_labelled_cells
from statloom.sources.store import TableStore
from statloom.streaming.incremental import run_available_now, read_parquet_stream

_TREE = "cover_tree"
_PREDICTIONS = "cover_predictions"


def score_arriving_cells(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    known_cells: DataFrame | None = None,
) -> DataFrame:
    """Score new cells and append their predicted cover type and confidence to a Parquet sink.

    If ``output_dir`` has no saved model, one is trained on ``known_cells``, which defaults to the
    cells already in ``inbox``. Later calls reuse it, so predictions are stable across restarts.
    """
    store = TableStore(spark, output_dir)
    if not store.versions(_TREE):
        if known_cells is None:
            known_cells = spark.read.schema(CELL_SCHEMA).parquet(str(inbox))
        fit_cover_tree(filter_labelled_cells(known_cells)).save(store, _TREE)

    cells = read_parquet_stream(spark, inbox, CELL_SCHEMA, files_per_batch)
    scored_df = ClassificationTree.load(store, _TREE).score(cells)
    predictions = scored_df.select(
        KEY, LABEL, "predicted", F.array_max("probability").alias("confidence")
    )
    sink_path = f"{store.root}/{_PREDICTIONS}"
    run_available_now(
        predictions.writeStream.format("parquet").option("path", sink_path),
        store,
        _PREDICTIONS,
    )
    return spark.read.schema(predictions.schema).parquet(sink_path)
