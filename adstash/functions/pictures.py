"""Fingerprints of decoded pictures by their brightness steps (a pandas UDF)."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS = 8
#: Brightness (of 255) by which a cell must exceed the one before it to count as a step.
STEP = 2
#: Share of red, green and blue in perceived brightness.
BRIGHTNESS = (0.299, 0.587, 0.114)


@lru_cache(maxsize=4096)
def _shares(size: int, cells: int) -> np.ndarray:
    """The weight of each of ``size`` pixels in the mean of each of ``cells`` equal parts of a side."""
    pixel, cell = np.arange(size + 1), np.linspace(0, size, cells + 1)[:, None]
    overlap = np.minimum(pixel[1:], cell[1:]) - np.maximum(pixel[:-1], cell[:-1])
    return np.maximum(overlap, 0) * cells / size


def brightness_steps(pixels: bytes | None, width: int, height: int) -> tuple[int | None, int | None]:
    """64 steps from left to right and 64 from top to bottom, as signed numbers.

    Both are None for pixel data that is missing or not of the stated size, and one is None
    where the brightness hardly changes in its direction, as all plain pictures would match.
    """
    if not pixels or len(pixels) != 3 * width * height:
        return None, None
    grey = np.frombuffer(pixels, np.uint8).reshape(height, width, 3) @ BRIGHTNESS
    found = []
    for rows, columns, axis in ((CELLS, CELLS + 1, 1), (CELLS + 1, CELLS, 0)):
        change = np.diff(_shares(height, rows) @ grey @ _shares(width, columns).T, axis=axis)
        plain = np.abs(change).max() <= STEP
        found.append(None if plain else int(np.packbits(change > STEP).view(">i8")[0]))
    return found[0], found[1]


def picture_steps(pixels: str, width: str, height: str) -> Column:
    """:func:`brightness_steps` of each picture, from the columns of these names."""

    @F.pandas_udf("across long, down long")
    def apply(pixels: pd.Series, width: pd.Series, height: pd.Series) -> pd.DataFrame:
        steps = [brightness_steps(*picture) for picture in zip(pixels, width, height)]
        return pd.DataFrame({name: pd.array([s[i] for s in steps], "Int64") for i, name in enumerate(("across", "down"))})

    return apply(pixels, width, height)
