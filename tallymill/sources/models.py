"""Serialization of the digit network as a table with one row (name, shape, weights) per tensor."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.network import TENSOR_SHAPES, Tensors
from tallymill.sources.tables import SCHEMAS, require_columns


def tensors_to_dataframe(spark: SparkSession, tensors: Tensors) -> DataFrame:
    columns = {
        "tensor_name": list(tensors),
        "shape": pa.array(
            [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
        ),
        "weights": pa.array(
            [tensor.ravel() for tensor in tensors.values()], pa.list_(pa.float32())
        ),
    }
    return spark.createDataFrame(pa.table(columns), SCHEMAS["digit_model"]).coalesce(1)


def load_network(spark: SparkSession, path: str) -> Tensors:
    """Load the saved network (about 0.5 MB) onto the driver, raising if it is incomplete."""
    model_df = require_columns(spark.read.parquet(path), SCHEMAS["digit_model"], path)
    arrow_table = (
        model_df.filter(f"tensor_name IN {tuple(TENSOR_SHAPES)}")
        .limit(len(TENSOR_SHAPES) + 1)
        .toArrow()
    )
    return parse_tensors(arrow_table, path)


def parse_tensors(table: pa.Table, path: str) -> Tensors:
    """Parse and validate the tensors in a table read from ``path``, ignoring unknown names."""
    table = table.filter(pc.field("tensor_name").isin(list(TENSOR_SHAPES)))
    tensors = {}
    for name, shape, weights in zip(
        table["tensor_name"], table["shape"], table["weights"]
    ):
        name, expected_shape = name.as_py(), TENSOR_SHAPES[name.as_py()]
        values = (
            weights.values.to_numpy(zero_copy_only=False)
            if weights.is_valid
            else np.empty(0)
        )
        if name in tensors:
            raise ValueError(f"{path}: tensor {name} is stored twice")
        if shape.as_py() != list(expected_shape) or values.size != math.prod(
            expected_shape
        ):
            raise ValueError(
                f"{path}: tensor {name} should have the shape {list(expected_shape)}"
            )
        if not np.isfinite(values).all():
            raise ValueError(f"{path}: tensor {name} has values that are not finite")
        tensors[name] = values.reshape(expected_shape)
    if missing := [name for name in TENSOR_SHAPES if name not in tensors]:
        raise ValueError(f"{path}: tensors are missing: {', '.join(missing)}")
    return tensors
