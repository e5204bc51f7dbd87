"""Data-parallel training of the digit network.

Uses local updates with periodic averaging (McDonald, Hall and Mann, 2010). In each round (the
``turn`` column), every worker starts from the same weights and runs Adam on its own shard, then
Spark averages the results. An epoch has enough rounds to keep the shards small, so no task holds
more than a few thousand samples, and only the averaged model is collected to the driver. The seed
determines the shards and their order, so task retries are deterministic. Each shard is stored as
one row, which a scan cannot split, so Spark shuffles the pixels once for any number of epochs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.images import IMAGE_SIZE, lists_to_matrix
from tallymill.functions.network import TENSOR_SHAPES, Tensors, compute_gradients
from tallymill.operators.columns import with_sql_columns
from tallymill.scratch import materialize

BATCH_SIZE = 32
LEARNING_RATE = 0.001
# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

# Smaller shards make too little progress per round; larger ones let the workers' weights diverge.
MIN_SHARD, MAX_SHARD = 512, 4096
_AVERAGING_PIECES = 64

_SIZES = [math.prod(shape) for shape in TENSOR_SHAPES.values()]


class TrainingState(NamedTuple):
    """Weights, Adam state and metrics shared by workers, serialised and averaged as one vector."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float = 0.0
    loss: float = 0.0
    accuracy: float = 0.0

    def pack(self) -> np.ndarray:
        return np.hstack(self, dtype=np.float32)

    @classmethod
    def unpack(cls, vector: np.ndarray) -> TrainingState:
        return cls(*np.split(vector[:-3].copy(), 3), *vector[-3:].tolist())


class TrainingResult(NamedTuple):
    tensors: Tensors
    rows: int
    # Mean loss and accuracy over the training batches of each epoch.
    history: list[tuple[float, float]]


def _unflatten_weights(weights: np.ndarray) -> Tensors:
    parts = np.split(weights, np.cumsum(_SIZES)[:-1])
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(TENSOR_SHAPES.items(), parts)
    }


def _init_training_state(seed: int) -> TrainingState:
    """Initialise with Glorot uniform kernels (Glorot and Bengio, 2010) and zero biases."""
    rng = np.random.default_rng(seed)
    state = TrainingState(*np.zeros((3, sum(_SIZES)), np.float32))
    for tensor in _unflatten_weights(state.weights).values():
        if tensor.ndim > 1:
            limit = math.sqrt(
                6 / (math.prod(tensor.shape[:-2]) * sum(tensor.shape[-2:]))
            )
            tensor[...] = rng.uniform(-limit, limit, tensor.shape)
    return state


def _run_gradient_descent(
    start: TrainingState, images: np.ndarray, labels: np.ndarray
) -> TrainingState:
    weights, first_moment, second_moment, steps, _, _ = TrainingState.unpack(
        start.pack()
    )
    tensors = _unflatten_weights(weights)
    loss = 0.0
    correct = 0
    for offset in range(0, len(labels), BATCH_SIZE):
        targets = labels[offset : offset + BATCH_SIZE]
        probabilities, tensor_grads = compute_gradients(
            tensors, images[offset : offset + BATCH_SIZE], targets
        )
        gradient = np.concatenate(
            [tensor_grads[name].ravel() for name in TENSOR_SHAPES]
        )
        steps += 1
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        step_size = (
            LEARNING_RATE
            * math.sqrt(1 - _SQUARE_DECAY**steps)
            / (1 - _MEAN_DECAY**steps)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
        loss -= np.log(
            np.maximum(probabilities[np.arange(len(targets)), targets], _EPSILON)
        ).sum()
        correct += (probabilities.argmax(axis=1) == targets).sum()
    return TrainingState(
        weights,
        first_moment,
        second_moment,
        steps,
        loss / len(labels),
        correct / len(labels),
    )


def _pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    shard = pa.concat_batches(batches).sort_by("sample_id")
    matrix = np.column_stack(
        [
            shard["label"].to_numpy(),
            lists_to_matrix(shard["pixels"], IMAGE_SIZE * IMAGE_SIZE),
        ]
    )
    packed = matrix.astype(np.float32).tobytes()
    yield pa.record_batch({"turn": shard["turn"][:1], "samples": [packed]})


def _train_shards(
    batches: Iterator[pa.RecordBatch], start: TrainingState, seed: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    for packed in (packed for batch in batches for packed in batch["samples"]):
        shard = np.frombuffer(packed.as_buffer(), np.float32).reshape(
            -1, 1 + IMAGE_SIZE * IMAGE_SIZE
        )
        shard = np.random.default_rng(seed).permutation(shard)
        state_vector = _run_gradient_descent(
            start, shard[:, 1:] / 255, shard[:, 0].astype(np.int64)
        ).pack()
        chunks = [
            chunk.tobytes() for chunk in np.array_split(state_vector, _AVERAGING_PIECES)
        ]
        yield pa.record_batch(
            {
                "piece": range(len(chunks)),
                "rows": [len(shard)] * len(chunks),
                "numbers": chunks,
            }
        )


def _average_chunk(outcomes: pa.Table) -> pa.Table:
    chunks = [
        np.frombuffer(chunk, np.float32) for chunk in outcomes["numbers"].to_pylist()
    ]
    sample_counts = outcomes["rows"].to_numpy()
    mean = np.average(chunks, axis=0, weights=sample_counts).astype(np.float32)
    return pa.table(
        {
            "piece": outcomes["piece"][:1],
            "rows": [sample_counts.sum()],
            "numbers": [mean.tobytes()],
        }
    )


def _take_turn(
    shards: DataFrame, start: TrainingState, seed: tuple[int, ...]
) -> tuple[TrainingState, int]:
    schema = "piece bigint, rows bigint, numbers binary"
    worker_states_df = shards.mapInArrow(
        partial(_train_shards, start=start, seed=seed), schema
    )
    averaged_df = worker_states_df.groupBy("piece").applyInArrow(_average_chunk, schema)
    chunks = averaged_df.toArrow().sort_by("piece")
    state_vector = np.frombuffer(b"".join(chunks["numbers"].to_pylist()), np.float32)
    return TrainingState.unpack(state_vector), chunks["rows"][0].as_py()


def train_network(
    samples: DataFrame, epochs: int = 5, seed: int = 0, max_shard: int = MAX_SHARD
) -> TrainingResult:
    """Train from random weights on all rows of ``sample_id``, 784 ``pixels`` and ``label``."""
    num_samples = samples.count()
    if not num_samples:
        raise ValueError("there are no usable training samples")
    num_workers = max(
        1,
        min(
            num_samples // MIN_SHARD,
            samples.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    num_rounds = math.ceil(num_samples / (num_workers * max_shard))
    shard_id = f"int(pmod(xxhash64(sample_id, {seed}), {num_rounds * num_workers}))"
    sharded_df = with_sql_columns(
        samples.select("sample_id", "pixels", "label"),
        turn=f"{shard_id} % {num_rounds}",
    )
    sharded_df = sharded_df.repartitionById(num_rounds * num_workers, F.expr(shard_id))
    packed_df = materialize(
        sharded_df.mapInArrow(_pack_shard, "turn int, samples binary"), ["turn"]
    )

    state, history = _init_training_state(seed), []
    for epoch in range(epochs):
        metrics = np.zeros(2)
        for round_no in range(num_rounds):
            shards = packed_df.filter(f"turn = {round_no}")
            state, samples_seen = _take_turn(shards, state, (seed, epoch, round_no))
            metrics += (
                np.array([state.loss, state.accuracy]) * samples_seen / num_samples
            )
        history.append(tuple(metrics.tolist()))
    return TrainingResult(_unflatten_weights(state.weights), num_samples, history)
