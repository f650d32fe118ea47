"""Mean spectra over many entries, and the main ways in which spectra depart from their mean."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarlens.session import keep_filters_above, stored

#: Sums that a task holds at once; each is as long as a spectrum.
MOST_SUMS = 2000


def mean_spectra(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean irradiance of all spectra of a group at every wavelength: ``keys, wl, n, mean_ird``.

    ``entries`` has the text columns ``keys`` and ``spectrum``.  Spectra on the same grid of
    wavelengths are summed position by position in each task, so that a group of a thousand spectra
    becomes one row for each grid before anything is shuffled.  Only these sums are taken apart
    and merged by wavelength.  Wavelengths are neither rounded nor filled in: a spectrum adds
    nothing between its own samples.  Groups without any sample give no row.
    """
    columns = [*keys, "n", "wl", "total"]

    def flush(sums: dict) -> pa.RecordBatch:
        rows = [(*group, n, np.frombuffer(grid), total) for (*group, grid), (n, total) in sums.items()]
        types = [*[pa.string()] * len(keys), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names=columns)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, list] = {}
        for batch in batches:
            groups, spectra = zip(*[batch[x].to_pylist() for x in keys]), batch["spectrum"]
            samples, ends = spectra.flatten(), np.cumsum(spectra.value_lengths().fill_null(0))
            wl, ird = (samples.field(x).to_numpy(zero_copy_only=False) for x in ("wl", "ird"))
            for group, begin, end in zip(groups, [0, *ends[:-1]], ends):
                if begin == end:
                    continue
                held = sums.setdefault((*group, wl[begin:end].tobytes()), [0, 0.0])
                held[0] += 1
                held[1] = held[1] + ird[begin:end]
            if len(sums) > MOST_SUMS:
                yield flush(sums)
                sums = {}
        yield flush(sums)

    schema = ", ".join([*[f"{x} string" for x in keys], "n long, wl array<double>, total array<double>"])
    added = entries.select(*[F.col(x).cast("string") for x in keys], "spectrum").mapInArrow(add_up, schema)
    samples = added.select(*keys, "n", F.inline(F.arrays_zip("wl", "total")))
    return samples.groupBy(*keys, "wl").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_ird"))


#: Wavelengths of daylight vectors in nm: 380, 385, ..., 780.
DAYLIGHT_GRID = range(380, 781, 5)
#: Spectra whose samples sum to less are near darkness.
LEAST_LIGHT = 0.81
#: With fewer different vectors there is no telling how they vary.
LEAST_VECTORS = 5


def daylight_vectors(entries: DataFrame) -> DataFrame:
    """``vector``: the samples of a spectrum on the daylight grid, divided by their sum.

    Spectra that lack one of them, or are near darkness, are left out.
    """
    first, last, step = DAYLIGHT_GRID[0], DAYLIGHT_GRID[-1], DAYLIGHT_GRID.step
    on_grid = F.filter("spectrum", lambda s: s["wl"].between(first, last) & (s["wl"] % step == 0))
    samples = keep_filters_above(entries.select(F.array_sort(on_grid).alias("samples"))).where(F.size("samples") == len(DAYLIGHT_GRID))
    summed = samples.select("samples", F.aggregate("samples", F.lit(0.0), lambda total, s: total + s["ird"]).alias("total"))
    return keep_filters_above(summed).where(F.col("total") >= LEAST_LIGHT).select(F.transform("samples", lambda s: s["ird"] / F.col("total")).alias("vector"))


def principal_components(vectors: DataFrame, count: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, their mean, and the ``count`` main components of their covariance with their shares.

    ``vectors`` has a column ``vector`` of arrays of one length.  Every task sums its vectors and their products, measured
    from the first vector of the table so that no digits are lost.  Only the summed matrix, whose size
    the length fixes, reaches the driver.
    """
    origin = np.array(vectors.first()[0])
    size = len(origin)

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            shifted = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size) - origin
            total += np.concatenate([[len(shifted)], shifted.sum(axis=0), (shifted.T @ shifted).ravel()])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    summed = vectors.mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.array([r.value for r in sorted(summed.collect())])
    n, mean, products = int(total[0]), total[1 : size + 1] / total[0], total[size + 1 :].reshape(size, size)
    values, directions = np.linalg.eigh((products - n * np.outer(mean, mean)) / (n - 1))
    main = np.argsort(values)[::-1][:count]
    return n, origin + mean, directions[:, main].T, values[main] / values.sum()


def daylight_components(entries: DataFrame, count: int = 3) -> DataFrame:
    """The typical daylight spectrum (component 0) and the main ways in which spectra depart from it.

    One row for each component and wavelength: ``component, wl, value, share, n``.  Every entry counts,
    copies too.  Fewer than five different vectors give no rows.
    """
    vectors, rows = stored(daylight_vectors(entries)), []
    if vectors.distinct().limit(LEAST_VECTORS).count() == LEAST_VECTORS:
        n, mean, directions, shares = principal_components(vectors, count)
        for component, (values, share) in enumerate(zip([mean, *directions], [None, *shares.tolist()])):
            rows += [(component, float(wl), value, share, n) for wl, value in zip(DAYLIGHT_GRID, values.tolist())]
    return entries.sparkSession.createDataFrame(rows, "component int, wl double, value double, share double, n long")
