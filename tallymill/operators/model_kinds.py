"""Built-in model loaders for :func:`scoring.score_with_model`."""

from __future__ import annotations

import pkgutil
from functools import partial

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import network
from tallymill.functions.images import NUM_CLASSES
from tallymill.operators.scan_input import ScanInput
from tallymill.operators.scoring import Loader, ModelFiles, Predict
from tallymill.sources.models import parse_tensors

# Supported ONNX input types and their NumPy dtypes.
_ONNX_TYPES = {
    "tensor(uint8)": np.uint8,
    "tensor(float16)": np.float16,
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
}


def load_network(files: ModelFiles) -> Predict:
    """Load the convolutional network from its tensor table."""
    tensors = parse_tensors(files.table(), files.path)
    return lambda images: network.probabilities(tensors, images)


def fit_centroids(labelled_scans: DataFrame, preprocessor: ScanInput) -> DataFrame:
    """Compute the mean feature vector per ``label``. Only partial aggregates are shuffled."""
    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("means")
    return preprocessor.transform(labelled_scans).groupBy("label").agg(centroid)


def load_centroids(files: ModelFiles) -> Predict:
    """Load a nearest-centroid classifier.

    A digit's probability is proportional to ``exp(-d)``, where ``d`` is the squared distance to its
    centroid. Digits without a centroid get probability 0.
    """
    table = files.table()
    labels = table["label"].to_numpy()
    centroids = np.array(table["means"].to_pylist())

    def predict(images: np.ndarray) -> np.ndarray:
        # Omit the image's squared norm: it is the same for every class and cancels in the softmax.
        logits = np.full((len(images), NUM_CLASSES), -np.inf)
        logits[:, labels] = 2 * images @ centroids.T - np.square(centroids).sum(axis=1)
        return network.softmax(logits)

    return predict


def load_onnx(files: ModelFiles, logits: bool = False) -> Predict:
    """Load ``model.onnx``, such as a Keras or PyTorch export. Requires ``onnxruntime``.

    Images are reshaped and cast to match the graph's input. If the graph has a fixed batch size,
    they are padded and split into batches of that size. The first output must be probabilities or,
    if ``logits`` is set, unnormalized log probabilities.
    """
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(files.read("model.onnx"), options)
    (input_spec,) = session.get_inputs()
    if input_spec.type not in _ONNX_TYPES:
        raise ValueError(
            f"the graph takes a {input_spec.type}, not one of {', '.join(_ONNX_TYPES)}"
        )
    (batch_dim, *image_shape), dtype = input_spec.shape, _ONNX_TYPES[input_spec.type]

    def predict(images: np.ndarray) -> np.ndarray:
        batch_size = batch_dim if isinstance(batch_dim, int) else len(images)
        pixels = images.round().clip(0, 255) if dtype is np.uint8 else images
        padded = np.pad(pixels.astype(dtype), ((0, -len(images) % batch_size), (0, 0)))
        outputs = [
            session.run(None, {input_spec.name: batch})[0]
            for batch in padded.reshape(-1, batch_size, *image_shape)
        ]
        scores = (
            np.concatenate(outputs)
            .reshape(len(padded), -1)[: len(images)]
            .astype(np.float64)
        )
        return network.softmax(scores) if logits else scores

    return predict


LOADERS = {
    "network": load_network,
    "centroid": load_centroids,
    "onnx": load_onnx,
    "onnx_logits": partial(load_onnx, logits=True),
}


def resolve_loader(name: str) -> Loader:
    """Resolve a loader from a ``LOADERS`` key or a custom ``package.module:function`` path."""
    try:
        return LOADERS.get(name) or pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        loader_names = ", ".join(LOADERS)
        raise ValueError(
            f"{name} is neither one of {loader_names} nor a module:function"
        ) from error
