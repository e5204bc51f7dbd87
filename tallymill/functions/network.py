"""The convolutional digit network on a batch of images, as a task needs it.

Two 3 by 3 convolutions, each followed by 2 by 2 max pooling, lead into two dense layers.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallymill.functions.images import (
    NUM_CLASSES,
    IMAGE_SIZE,
    matrix_to_lists,
    lists_to_matrix,
)

# The network's tensors. Kernels are indexed [row, column, input, output] or [input, output].
TENSOR_SHAPES = {
    "conv1_kernel": (3, 3, 1, 32),
    "conv1_bias": (32,),
    "conv2_kernel": (3, 3, 32, 64),
    "conv2_bias": (64,),
    "dense1_kernel": (1600, 64),
    "dense1_bias": (64,),
    "dense2_kernel": (64, NUM_CLASSES),
    "dense2_bias": (NUM_CLASSES,),
}

Tensors = Mapping[str, np.ndarray]

# Few enough images for a layer's values to stay in the processor's cache.
_INFERENCE_BATCH_SIZE = 16


def _extract_patches(images: np.ndarray) -> np.ndarray:
    """All 3 by 3 patches, as [corner of the pooling block, image, block row, column, value]."""
    count, size, _, depth = images.shape
    blocks = (size - 2) // 2
    windows = sliding_window_view(images, (3, 3), (1, 2))[:, : 2 * blocks, : 2 * blocks]
    cornered = windows.reshape(count, blocks, 2, blocks, 2, depth, 3, 3)
    return cornered.transpose(2, 4, 0, 1, 3, 6, 7, 5).reshape(
        4, count, blocks, blocks, 9 * depth
    )


def _flatten_to_matrix(tensor: np.ndarray) -> np.ndarray:
    return tensor.reshape(-1, tensor.shape[-1])


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _forward(tensors: Tensors, images: np.ndarray) -> tuple[np.ndarray, dict]:
    """The class probabilities, and each layer's input, raw sums and output."""
    signal = images.reshape(-1, IMAGE_SIZE, IMAGE_SIZE, 1)
    trace = {}
    for layer in ("conv1", "conv2", "dense1", "dense2"):
        inputs = (
            _extract_patches(signal)
            if layer.startswith("conv")
            else signal.reshape(1, len(images), -1)
        )
        kernel = _flatten_to_matrix(tensors[f"{layer}_kernel"])
        sums = (_flatten_to_matrix(inputs) @ kernel).reshape(*inputs.shape[:-1], -1)
        signal = sums.max(axis=0) + tensors[f"{layer}_bias"]
        signal = signal if layer == "dense2" else np.maximum(signal, 0)
        trace[layer] = inputs, sums, signal
    return softmax(signal), trace


def _max_pool_mask(sums: np.ndarray) -> np.ndarray:
    """A mask of the one corner that pooling took from each block."""
    winners = sums == sums.max(axis=0)
    for corner in range(1, len(winners)):
        winners[corner] &= ~winners[:corner].any(axis=0)
    return winners


def _fold_patches(patches: np.ndarray, like: np.ndarray) -> np.ndarray:
    """The reverse of :func:`_patches`, adding up wherever patches overlap."""
    _, count, blocks, _, _ = patches.shape
    cornered = patches.reshape(2, 2, count, blocks, blocks, 3, 3, -1)
    images = np.zeros_like(like)
    for down, right, row, column in np.ndindex(2, 2, 3, 3):
        view = images[:, down + row :: 2, right + column :: 2][:, :blocks, :blocks]
        view += cornered[down, right, :, :, :, row, column]
    return images


def compute_gradients(
    tensors: Tensors, images: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, dict]:
    """The class probabilities, and the gradient of the mean cross-entropy for every tensor."""
    probabilities, trace = _forward(tensors, images)
    error = (probabilities - np.eye(NUM_CLASSES, dtype=images.dtype)[labels]) / len(
        labels
    )
    found = {}
    for layer, (inputs, sums, output) in reversed(trace.items()):
        error = (
            _fold_patches(error, output)
            if layer == "conv1"
            else error.reshape(output.shape)
        )
        error = error if layer == "dense2" else error * (output > 0)
        kernel = tensors[f"{layer}_kernel"]
        at_sums = _flatten_to_matrix(error * _max_pool_mask(sums))
        found[f"{layer}_bias"] = _flatten_to_matrix(error).sum(axis=0)
        found[f"{layer}_kernel"] = (_flatten_to_matrix(inputs).T @ at_sums).reshape(
            kernel.shape
        )
        if layer != "conv1":
            error = (at_sums @ _flatten_to_matrix(kernel).T).reshape(inputs.shape)
    return probabilities, found


def probabilities(
    tensors: Tensors, images: np.ndarray, white: float = 1.0
) -> np.ndarray:
    """The ten digit probabilities per row of 784 grey values, of which ``white`` is brightest."""
    exact = {name: tensor.astype(np.float64) for name, tensor in tensors.items()}
    scores = np.empty((len(images), NUM_CLASSES))
    for start in range(0, len(images), _INFERENCE_BATCH_SIZE):
        batch = slice(start, start + _INFERENCE_BATCH_SIZE)
        scores[batch] = _forward(exact, images[batch].astype(np.float64) / white)[0]
    return scores


def class_probabilities(image: Column, tensors: Tensors, white: float = 1.0) -> Column:
    """The :func:`probabilities` of a column of images; null where the image is."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def score(images: pa.Array) -> pa.Array:
        return matrix_to_lists(
            probabilities(
                tensors, lists_to_matrix(images, IMAGE_SIZE * IMAGE_SIZE), white
            ),
            images,
        )

    return score(image)
