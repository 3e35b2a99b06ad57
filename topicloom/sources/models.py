"""Word-vector models: the stored layout, JSON lines and validation.

A model is one row per word. Stored, the vector is a struct
``{type: 1, values: [...]}`` (the dense-vector layout); in the jobs it is
unwrapped to ``vector array<double>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.schemas import MODEL_DDL

DENSE_TYPE = 1


def unwrap_model(stored: DataFrame, dim: int | None = None) -> DataFrame:
    """``(word, vector struct)`` to ``(word, vector array<double>)``.

    With ``dim`` set, rows whose values are null or not ``dim`` long are
    rejected (left out); ``invalid_vectors`` lists them.
    """
    model = stored.select(
        F.col("word").cast("string").alias("word"),
        F.col("vector.values").cast("array<double>").alias("vector"),
    )
    if dim is not None:
        model = model.where(F.col("vector").isNotNull() & (F.size("vector") == dim))
    return model


def invalid_vectors(stored: DataFrame, dim: int) -> DataFrame:
    """Stored rows whose vector is null or not ``dim`` long."""
    values = F.col("vector.values")
    return stored.where(values.isNull() | (F.size(values) != dim))


def wrap_model(model: DataFrame) -> DataFrame:
    """``(word, vector array<double>)`` to the stored struct layout."""
    return model.select(
        "word",
        F.struct(
            F.lit(DENSE_TYPE).cast("bigint").alias("type"),
            F.col("vector").cast("array<double>").alias("values"),
        ).alias("vector"),
    )


def read_stored_model(spark: SparkSession, path: str, dim: int | None = None) -> DataFrame:
    """Load a model stored as Parquet in the struct layout."""
    return unwrap_model(spark.read.parquet(path), dim)


def write_model_json(model: DataFrame, folder: str) -> None:
    """Write a model as JSON lines ``{word, vector: {type, values}}``.

    The folder must not exist: an existing folder is an error and is left
    untouched. Spark marks the folder complete with ``_SUCCESS``.
    """
    wrap_model(model).write.mode("errorifexists").json(folder)


def read_model_json(spark: SparkSession, folder: str, dim: int | None = None) -> DataFrame:
    """Load a JSON-lines model with an explicit schema, keyed by word."""
    return unwrap_model(spark.read.schema(MODEL_DDL).json(folder), dim)
