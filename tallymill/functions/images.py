"""Expressions over decoded images and class probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

IMAGE_SIZE = 28
NUM_CLASSES = 10

# RGB-to-greyscale conversion weights (ITU-R BT.601).
LUMA_WEIGHTS = (0.299, 0.587, 0.114)


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix, skipping null lists."""
    return lists.flatten().to_numpy().reshape(-1, width)


def matrix_to_lists(matrix: np.ndarray, reference: pa.Array) -> pa.Array:
    """Convert matrix rows to Arrow lists aligned with the non-null positions of ``reference``."""
    is_valid = reference.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.append(0, is_valid.cumsum() * matrix.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=reference.is_null())


def _resampling_weights(input_size: int, output_size: int) -> np.ndarray:
    """Compute the area weight of each input pixel in each output pixel along one axis."""
    edges = np.arange(output_size + 1) * input_size / output_size
    coverage = np.clip(edges[:, None] - np.arange(input_size), 0, 1)
    return np.diff(coverage, axis=0) * output_size / input_size


def grey_thumbnail(
    height: Column,
    width: Column,
    pixels: Column,
    size: int = IMAGE_SIZE,
    black: float = 0.0,
    white: float = 1.0,
) -> Column:
    """Area-resample a greyscale or RGB image to ``size`` x ``size`` grey levels from ``black`` to ``white``."""

    @F.arrow_udf(ArrayType(FloatType()))
    def resize(heights: pa.Array, widths: pa.Array, images: pa.Array) -> pa.Array:
        valid_images = [
            record
            for record in zip(heights.to_pylist(), widths.to_pylist(), images)
            if record[2].is_valid
        ]
        resized = np.empty((len(valid_images), size * size), np.float32)
        for index, (num_rows, num_cols, values) in enumerate(valid_images):
            image = values.values.to_numpy().reshape(num_rows, num_cols, -1)
            grey = (
                image @ LUMA_WEIGHTS
                if image.shape[2] == len(LUMA_WEIGHTS)
                else image[:, :, 0]
            )
            thumbnail = (
                _resampling_weights(num_rows, size)
                @ grey
                @ _resampling_weights(num_cols, size).T
            )
            resized[index] = black + (white - black) * thumbnail.ravel() / 255
        return matrix_to_lists(resized, images)

    return resize(height, width, pixels)


def normalise_pixels(pixels: Column) -> Column:
    """Scale pixel values from [0, 255] to [0, 1]."""
    return F.transform(pixels, lambda pixel: pixel / 255)


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
