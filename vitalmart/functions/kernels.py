"""NumPy kernels that run inside tasks, on batches whose size Spark has already bounded."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each value in a partition that is non-null and differs from the previous value."""
    previous = pa.nulls(1, pa.int64())
    for values in batches:
        shifted = pa.concat_arrays([previous, values])
        previous = shifted[-1:]
        yield pc.coalesce(pc.not_equal(values, shifted[:-1]), values.is_valid())


def label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their connected component."""
    parent = np.arange(num_nodes)
    while (parent[sources] != parent[targets]).any():
        roots = parent[sources], parent[targets]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def local_roots(batches: Iterator[pd.DataFrame], salt: int) -> Iterator[pd.DataFrame]:
    """Map each node in a partition's edges to a pseudo-random root in its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pd.concat(batches)
    endpoints = edges.melt("Layer", ["Source", "Target"], value_name="Node")
    endpoints["Draw"] = pd.util.hash_array(endpoints["Node"].to_numpy() ^ salt)
    node_indices = endpoints.groupby(["Draw", "Node", "Layer"]).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]][
        ["Layer", "Node"]
    ]
    labels = label_components(len(nodes), *np.split(node_indices, 2))
    yield nodes.assign(Root=nodes["Node"].to_numpy()[labels])


def pairwise_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute per-batch statistics for each question pair over pairwise-complete observations.

    An observation is a row with the arrays ``Questions`` and ``Values``. Matrix products of the
    values and their presence mask give the sums for all pairs at once.
    """
    for batch in batches:
        columns, questions = pd.factorize(
            np.concatenate(batch["Questions"].to_list()), sort=True
        )
        rows = np.repeat(np.arange(len(batch)), batch["Questions"].map(len))
        values = np.full((len(batch), len(questions)), np.nan)
        values[rows, columns] = np.concatenate(batch["Values"].to_list())
        present = ~np.isnan(values)
        medians = np.nanmedian(values, axis=0)
        centered = np.where(present, values - medians, 0.0)
        mask = present.astype(float)

        # Entry [a, b] describes question a over the observations that also have question b.
        counts = mask.T @ mask
        sums = centered.T @ mask
        sum_squares = (centered**2).T @ mask
        mins = np.column_stack(
            [np.fmin.reduce(values[row_mask]) for row_mask in present.T]
        )
        maxs = np.column_stack(
            [np.fmax.reduce(values[row_mask]) for row_mask in present.T]
        )

        a, b = np.nonzero(np.triu(counts, 1))
        n = counts[a, b]
        pairs = {
            "QuestionA": questions[a],
            "QuestionB": questions[b],
            "N": n.astype(np.int64),
        }
        pairs["CovXY"] = (centered.T @ centered)[a, b] / n - sums[a, b] * sums[
            b, a
        ] / n**2
        for axis, i, j in (("X", a, b), ("Y", b, a)):
            mean = sums[i, j] / n
            pairs[f"Mean{axis}"] = medians[i] + mean
            pairs[f"Var{axis}"] = sum_squares[i, j] / n - mean**2
            pairs[f"Min{axis}"], pairs[f"Max{axis}"] = mins[i, j], maxs[i, j]
        yield pd.DataFrame(pairs)


def solve_year_levels(links: pd.DataFrame) -> pd.DataFrame:
    """Solve the linear system for one question's year levels, given one row per pair of years."""
    years = links[links["YearStart"] == links["OtherYear"]].sort_values("YearStart")
    row = np.searchsorted(years["YearStart"], links["YearStart"])
    column = np.searchsorted(years["YearStart"], links["OtherYear"])
    area_counts = years["AreaCount"].to_numpy(float)
    coefficients = np.diag(area_counts)
    coefficients[row, column] -= links["Link"].to_numpy()

    # Each connected component of years has one free constant. Fix it by preserving its mean.
    labels = label_components(len(years), row, column)
    same_component = labels[:, None] == labels
    weights = same_component * (area_counts / (same_component @ area_counts))[:, None]
    rhs = years["Deviation"].to_numpy() + weights @ years["Total"].to_numpy()
    levels = np.linalg.solve(coefficients + weights * area_counts, rhs)
    means = {"RawMean": years["Total"] / area_counts, "AdjustedMean": levels}
    return years[["Question", "YearStart", "AreaCount"]].assign(**means)
