"""MLlib transformer that preprocesses raw scans into features and is saved with the model."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.images import IMAGE_SIZE, grey_thumbnail
from tallymill.operators import digits
from tallymill.operators.columns import with_sql_columns


class ScanInput(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Converts scans to greyscale, resizes them to ``side`` by ``side`` and rescales pixel values.

    ``black`` and ``white`` are the values that the model expects for those two shades: 0 and 255
    for raw bytes, -1 and 1 for centred input, 1 and 0 for inverted images. ``transform`` adds the
    ``features`` vector column and drops invalid scans.
    """

    side = Param(Params._dummy(), "side", "cells along each edge", TypeConverters.toInt)
    black = Param(
        Params._dummy(), "black", "the value of a black cell", TypeConverters.toFloat
    )
    white = Param(
        Params._dummy(), "white", "the value of a white cell", TypeConverters.toFloat
    )

    def __init__(self, side: int = IMAGE_SIZE, black: float = 0.0, white: float = 1.0):
        super().__init__()
        if side < 1 or black == white:
            raise ValueError("side must be positive, and black must differ from white")
        self._set(side=side, black=black, white=white)

    @property
    def size(self) -> int:
        """The number of features per image."""
        return self.getOrDefault(self.side) ** 2

    def values(self) -> Column:
        """Return a valid scan's preprocessed pixels as an array in row-major order."""
        param_values = map(self.getOrDefault, (self.side, self.black, self.white))
        return grey_thumbnail(
            F.col("height"), F.col("width"), F.col("pixels"), *param_values
        )

    def _transform(self, scans: DataFrame) -> DataFrame:
        valid_scans = digits.get_valid_scans(digits.validate_scans(scans))
        return valid_scans.withColumn("features", array_to_vector(self.values()))


def samples_as_scans(samples: DataFrame, split: str) -> DataFrame:
    """Convert a split's labelled samples to greyscale scans.

    This lets training use the same preprocessing as scoring.
    """
    labelled_samples = digits.get_valid_samples(samples, split)
    return with_sql_columns(
        labelled_samples, height=str(IMAGE_SIZE), width=str(IMAGE_SIZE), channels="1"
    )
