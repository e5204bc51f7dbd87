"""NumPy reference implementation of image resizing and CNN digit classification."""

from collections import Counter
from functools import cache

import numpy as np

from tests.support import table_rows


def is_usable(height, width, channels, pixels):
    if (
        None in (height, width, pixels)
        or min(height, width) <= 0
        or channels not in (1, 3)
    ):
        return False
    return len(pixels) == height * width * channels and all(
        p is not None and 0 <= p <= 255 for p in pixels
    )


def prepare(height, width, channels, pixels, size=28):
    """Convert to greyscale, resize to ``size`` x ``size`` by area averaging, and scale to [0, 1].

    Repeating each pixel ``size`` times along an axis makes the area average an unweighted mean.
    """
    image = np.array(pixels, float).reshape(height, width, channels)
    grey = (image * ([0.299, 0.587, 0.114] if channels == 3 else [1])).sum(axis=2)
    grey = grey.repeat(size, axis=0).reshape(size, height, width).mean(axis=1)
    return grey.repeat(size, axis=1).reshape(size, size, width).mean(axis=2) / 255


def rows_to_tensors(rows):
    return {
        name: np.array(weights, float).reshape(shape)
        for name, shape, weights, *_ in rows
    }


def probabilities(tensors, image):
    features = np.reshape(image, (28, 28, 1))
    for layer in ("conv1", "conv2"):
        size, kernel = len(features) - 2, tensors[f"{layer}_kernel"]
        convolved = sum(
            features[r : r + size, c : c + size] @ kernel[r, c]
            for r in range(3)
            for c in range(3)
        )
        relu = np.maximum(convolved + tensors[f"{layer}_bias"], 0)
        half = size // 2
        features = (
            relu[: 2 * half, : 2 * half].reshape(half, 2, half, 2, -1).max(axis=(1, 3))
        )
    hidden = np.maximum(
        features.ravel() @ tensors["dense1_kernel"] + tensors["dense1_bias"], 0
    )
    exp_logits = np.exp(hidden @ tensors["dense2_kernel"] + tensors["dense2_bias"])
    return exp_logits / exp_logits.sum()


@cache
def prepared_scans(folder):
    scans = table_rows(folder, "digit_scans")
    return {
        (n, name): prepare(*image) for n, name, *image, _ in scans if is_usable(*image)
    }


@cache
def scan_scores(folder):
    tensors = rows_to_tensors(table_rows(folder, "digit_model"))
    return {
        scan: probabilities(tensors, image)
        for scan, image in prepared_scans(folder).items()
    }


def folder_counts(folder):
    counts = Counter(
        (name, scores.argmax()) for (_, name), scores in scan_scores(folder).items()
    )
    usable = Counter(name for _, name in scan_scores(folder))
    total = Counter(scan[1] for scan in table_rows(folder, "digit_scans"))
    return [
        (n, d, counts[n, d], usable[n], total[n] - usable[n])
        for n in total
        for d in range(10)
    ]


def load_usable_samples(folder, split):
    return {
        sample_id: (np.array(pixels) / 255, label)
        for sample_id, split_name, pixels, label in table_rows(folder, "digit_samples")
        if split_name == split
        and len(pixels) == 784
        and None not in pixels
        and label in range(10)
    }
