"""Least-squares gradient boosting of regression trees using distributed histogram aggregation.

Rows are binned and cached in blocks. For each tree level, one job aggregates the residuals by node,
feature and bin; only these histograms, whose size is independent of the row count, reach the
driver. Bins, gains and step sizes match Spark ML's ``GBTRegressor``, which is much slower
because it keeps several objects per row and aggregates every row at every level.

Every job scans all blocks, so large inputs use a compact (``lean``) layout that only affects
rounding: features with few bins are bundled into one byte and aggregated jointly, each row stores
only its residual, the larger sibling's histogram is derived by subtracting the smaller one's from
the parent's, and sums of squares, which no split depends on, are computed once at the end.

Nodes are numbered from 1, and the children of ``n`` are ``2n`` and ``2n + 1``. Moments are the
count, the sum and the sum of squares of residuals, along the first axis of an array.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Container, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from roomtide.session import get_shared_folder

# Enough split candidates to distinguish a few hundred buildings, or the days of a year.
MAX_BINS = 256
# The trees have no other regularisation; this keeps a meter spike from getting its own leaf.
MIN_ROWS_PER_LEAF = 5
# Truncate the lineage: tasks carry all trees since the last checkpoint and replay them on executor loss.
TREES_PER_CHECKPOINT = 34
# Use the lean layout above this row count. On smaller inputs it would only add rounding error.
SHARE_SUMS_ABOVE_ROWS = 100_000

_ROWS_PER_BLOCK = 40_000
_MAX_SUMS_TO_DRIVER = 32
# The negative gradient of the squared error is the residual multiplied by this factor.
_LOSS_GRADIENT_SCALE = 2.0
# In the top levels of a tree, a column comparison per node is faster than a lookup per row.
_NARROW_LEVELS = 5
_MAX_UNFROZEN_OBJECTS = 20_000
_REUSED_BYTES = 30_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block of rows: bin codes indexed by bundle and row, targets, and current predictions. The lean
# layout stores residuals in place of the targets and omits the predictions.
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None]


class BinLayout(NamedTuple):
    """Bin count per feature, feature bundles that share a code, and whether the layout is lean."""

    widths: Sequence[int]
    bundles: Sequence[Sequence[int]]
    lean: bool


class Tree(NamedTuple):
    """Per-node arrays. Rows go left if their ``feature`` bin is <= ``bin``; leaves have gain 0."""

    weight: float
    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    moments: np.ndarray

    @classmethod
    def blank(cls, weight: float, depth: int) -> Tree:
        """Allocate an empty tree of the given depth that routes all rows left."""
        num_nodes = 2 ** (depth + 1)
        always_left = np.zeros(num_nodes, np.int32), np.full(num_nodes, 255, np.uint8)
        return cls(weight, *always_left, np.zeros(num_nodes), np.zeros((3, num_nodes)))

    def means(self) -> np.ndarray:
        """Return each node's unweighted prediction."""
        return self.moments[1] / np.maximum(self.moments[0], 1)


def split_candidates(sample: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, reduced to equal-frequency bins if too many."""
    distinct_values, counts = np.unique(sample, return_counts=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    thresholds = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts[:-1], cumulative_counts[1:], strict=True
    ):
        target_count = (len(thresholds) + 1) * len(sample) / MAX_BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return np.array(thresholds)


def fit_boosted_trees(
    examples_df: DataFrame,
    num_rows: int,
    thresholds: Sequence[np.ndarray],
    rounds: int,
    depth: int,
    rate: float,
) -> list[Tree]:
    """Fit boosted trees to rows of one double column per threshold array, followed by the target.

    The first tree fits the target at full weight; later trees fit the loss's negative gradient.
    """
    get_shared_folder(examples_df.sparkSession)
    layout = _build_layout(thresholds, lean=num_rows > SHARE_SUMS_ABOVE_ROWS)
    initial_blocks = _encode_examples(examples_df, thresholds, layout)
    cached_rdds = [initial_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    initial_blocks.checkpoint()
    try:
        trees = [_grow_tree(initial_blocks, layout, depth, slope=1.0, weight=1.0)]
        while len(trees) < rounds:
            cached_rdds.append(
                _update_predictions(cached_rdds[-1], trees[-1], layout, depth)
            )
            cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if len(trees) % TREES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
            trees.append(
                _grow_tree(
                    cached_rdds[-1],
                    layout,
                    depth,
                    slope=_LOSS_GRADIENT_SCALE,
                    weight=rate,
                )
            )
            cached_rdds.pop(0).unpersist()
        if layout.lean:
            _backfill_squared_residuals(initial_blocks, trees, layout, depth)
        return trees
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()


def squared_errors(
    examples_df: DataFrame,
    thresholds: Sequence[np.ndarray],
    trees: Sequence[Tree],
    depth: int,
) -> np.ndarray:
    """Sum the squared errors after each tree in one job. Input is as for ``fit_boosted_trees``."""
    layout = _build_layout(thresholds, lean=True)
    # Residuals are measured before each tree, so append a placeholder tree to get the final error.
    squared_sums = _sum_squared_residuals(
        _encode_examples(examples_df, thresholds, layout),
        [*trees, trees[-1]],
        layout,
        depth,
    )
    return squared_sums[1:].sum(axis=1)


def variance(moments: np.ndarray) -> np.ndarray:
    """Return the variance of the residuals, or 0 where the count is 0."""
    count = np.maximum(moments[0], 1)
    total = moments[1]
    squared_sum = moments[2]
    return (squared_sum - total * total / count) / count


def _build_layout(thresholds: Sequence[np.ndarray], lean: bool) -> BinLayout:
    bin_counts = [len(feature_thresholds) + 1 for feature_thresholds in thresholds]
    return BinLayout(
        bin_counts, _bundle_features(bin_counts, MAX_BINS if lean else 0), lean
    )


def _encode_examples(
    examples_df: DataFrame, thresholds: Sequence[np.ndarray], layout: BinLayout
) -> RDD:
    """Bin the examples and pack them into blocks, with no tree applied yet."""
    encode = partial(_bin_features, thresholds, layout.bundles)
    packed_df = examples_df.mapInArrow(encode, "codes binary, target binary")
    return packed_df.rdd.mapPartitions(partial(_build_blocks, layout.lean))


def _bin_features(
    thresholds: Sequence[np.ndarray],
    bundles: Sequence[Sequence[int]],
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin the features and encode each bundle as a mixed-radix code with one digit per feature."""
    for chunk in chunks:
        *features, target = (
            column.to_numpy(zero_copy_only=False) for column in chunk.columns
        )
        if not all(np.isfinite(column).all() for column in (*features, target)):
            raise ValueError("features and targets must not be null, NaN or infinite")
        bins = list(map(np.searchsorted, thresholds, features))
        codes = np.empty((len(bundles), len(target)), np.uint8)
        for bundle_codes, bundle in zip(codes, bundles, strict=True):
            radices = [len(thresholds[feature]) + 1 for feature in bundle]
            bundle_codes[:] = np.ravel_multi_index(
                [bins[feature] for feature in bundle], radices
            )
        yield pa.record_batch(
            {"codes": [codes.tobytes()], "target": [target.tobytes()]}
        )


def _build_blocks(lean: bool, packed: Iterable[tuple[bytes, bytes]]) -> Iterator[Block]:
    """Merge chunks into blocks that amortise NumPy call overhead but still fit the CPU cache."""
    codes, targets = [], []

    def build_block() -> Block:
        target = np.concatenate(targets)
        return np.hstack(codes), target, None if lean else np.zeros_like(target)

    for chunk_codes, chunk_target in packed:
        targets.append(np.frombuffer(chunk_target))
        codes.append(np.frombuffer(chunk_codes, np.uint8).reshape(-1, len(targets[-1])))
        if sum(map(len, targets)) >= _ROWS_PER_BLOCK:
            yield build_block()
            codes, targets = [], []
    if targets:
        yield build_block()


def _decode_bins(
    codes: np.ndarray,
    required_features: Container[int],
    bin_counts: Sequence[int],
    bundles: Sequence[Sequence[int]],
) -> np.ndarray:
    """Decode bins by feature and row. Only ``required_features`` are initialised."""
    bins = np.empty((len(bin_counts), codes.shape[1]), np.uint8)
    for bundle_codes, bundle in zip(codes, bundles, strict=True):
        place_value = 1
        for feature in reversed(bundle):
            if feature in required_features:
                digit = np.floor_divide(bundle_codes, place_value, out=bins[feature])
                if feature != bundle[0]:
                    # NumPy's floor division is many times faster than its modulo on uint8.
                    digit -= digit // bin_counts[feature] * bin_counts[feature]
            place_value *= bin_counts[feature]
    return bins


def _nodes_at_level(
    level: int, bins: np.ndarray, split_features: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return each row's node at ``level``, given each node's ``last`` left bin. Leaves route left."""
    num_rows = bins.shape[1]
    nodes = np.ones(num_rows, np.uint8)
    for current_level in range(level):
        if current_level < _NARROW_LEVELS:
            goes_right = np.zeros(num_rows, bool)
            for node in range(2**current_level, 2 ** (current_level + 1)):
                goes_right |= (nodes == node) & (
                    bins[split_features[node]] > last[node]
                )
        else:
            nodes = nodes.astype(np.intp, copy=False)
            flat_indices = (split_features.astype(np.intp) * num_rows).take(nodes)
            flat_indices += np.arange(num_rows)
            goes_right = bins.take(flat_indices) > last.take(nodes)
        nodes += nodes
        nodes += goes_right.view(np.uint8)
    return nodes


def _leaf_values_and_splits(
    tree: Tree, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weighted leaf values, pushed down to the last level, and the tree's splits."""
    leaf_values = tree.means() * tree.weight
    for leaf in np.flatnonzero(tree.gain[: 2**depth] == 0):
        leaf_values[2 * leaf] = leaf_values[leaf]
    return leaf_values, tree.feature[: 2**depth], tree.bin[: 2**depth]


def _update_predictions(blocks: RDD, tree: Tree, layout: BinLayout, depth: int) -> RDD:
    """Add the tree's output to each block's predictions, or subtract it from lean residuals."""
    (leaf_values, split_features, split_bins), (bin_counts, bundles, lean) = (
        _leaf_values_and_splits(tree, depth),
        layout,
    )
    required_features = set(split_features.tolist())

    def update_block(block: Block) -> Block:
        codes, target, prediction = block
        delta = leaf_values.take(
            _nodes_at_level(
                depth,
                _decode_bins(codes, required_features, bin_counts, bundles),
                split_features,
                split_bins,
            )
        )
        return (
            (codes, target - delta, None)
            if lean
            else (codes, target, prediction + delta)
        )

    return blocks.map(update_block)


def _sum_squared_residuals(
    start: RDD, trees: Sequence[Tree], layout: BinLayout, depth: int
) -> np.ndarray:
    """Sum the squared residuals before each tree by its last-level nodes, in one job."""
    tree_arrays, (bin_counts, bundles, _) = [
        _leaf_values_and_splits(tree, depth) for tree in trees
    ], layout

    def aggregate_partition(partition: Iterable[Block]) -> Iterator[list[np.ndarray]]:
        sums = np.zeros((len(tree_arrays), 2 ** (depth + 1)))
        for codes, residuals, _ in partition:
            bins = _decode_bins(codes, range(len(bin_counts)), bin_counts, bundles)
            for node_sums, (leaf_values, *splits) in zip(
                sums, tree_arrays, strict=True
            ):
                nodes = _nodes_at_level(depth, bins, *splits)
                node_sums += np.bincount(nodes, residuals * residuals, len(node_sums))
                residuals = residuals - leaf_values.take(nodes)
        yield [sums]

    return _total(start.mapPartitions(aggregate_partition))[0]


def _backfill_squared_residuals(
    start: RDD, trees: Sequence[Tree], layout: BinLayout, depth: int
) -> None:
    """Fill in the sums of squares of trees that were grown without them."""
    squared_sums = _sum_squared_residuals(start, trees, layout, depth)
    squared_sums[1:] *= _LOSS_GRADIENT_SCALE**2
    for node in range(2**depth - 1, 0, -1):
        squared_sums[:, node] = (
            squared_sums[:, 2 * node] + squared_sums[:, 2 * node + 1]
        )
    for tree, node_sums in zip(trees, squared_sums, strict=True):
        tree.moments[2] = np.where(tree.moments[0] > 0, node_sums, 0)


def _bundle_features(bin_counts: Sequence[int], limit: int) -> list[list[int]]:
    """Group features into bundles of at most ``limit`` bin combinations, or else singletons."""
    bundles = []
    for feature in np.argsort(bin_counts, kind="stable")[::-1].tolist():
        for bundle in bundles:
            if (
                math.prod(max(bin_counts[member], 2) for member in (*bundle, feature))
                <= limit
            ):
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return bundles


def _histograms(
    blocks: RDD,
    tree: Tree,
    level: int,
    nodes: np.ndarray,
    layout: BinLayout,
    slope: float,
) -> np.ndarray:
    """Aggregate moments by node and bin in one job, concatenating the bins of all features.

    The lean layout omits the sums of squares.
    """
    splits = tree.feature[: 2**level], tree.bin[: 2**level]
    required_features, (bin_counts, bundles, lean) = set(splits[0][1:].tolist()), layout

    def aggregate_partition(partition: Iterable[Block]) -> Iterator[list[np.ndarray]]:
        _tune_worker()
        node_to_slot = np.full(2 ** (level + 1), -1, np.int16)
        node_to_slot[nodes] = np.arange(len(nodes))
        # Store counts in the real part and residuals in the imaginary part to sum both in one call.
        sums = np.zeros((len(bundles), len(nodes) * MAX_BINS), complex)
        squared_sums = None if lean else np.zeros(sums.shape)
        for codes, target, prediction in partition:
            residuals = target if lean else target - prediction
            offsets = 0
            if level:
                bins = _decode_bins(codes, required_features, bin_counts, bundles)
                slots = node_to_slot.take(_nodes_at_level(level, bins, *splits))
                active_rows = np.flatnonzero(slots >= 0)
                codes = codes.take(active_rows, axis=1)
                residuals = residuals.take(active_rows)
                offsets = slots.take(active_rows).astype(np.intp) * MAX_BINS
            row_stats = np.ones(len(residuals), complex)
            np.multiply(residuals, slope, out=row_stats.imag)
            for bundle_index, bundle_codes in enumerate(codes):
                flat_indices = np.add(bundle_codes, offsets, dtype=np.intp)
                np.add.at(sums[bundle_index], flat_indices, row_stats)
                if not lean:
                    np.add.at(
                        squared_sums[bundle_index],
                        flat_indices,
                        row_stats.imag * row_stats.imag,
                    )
        moments = (
            (sums.real, sums.imag) if lean else (sums.real, sums.imag, squared_sums)
        )
        counts, *higher_moments = (
            _unbundle_histograms(moment, bin_counts, bundles) for moment in moments
        )
        yield [counts.astype(np.min_scalar_type(int(counts.max()))), *higher_moments]

    return _total(blocks.mapPartitions(aggregate_partition))


def _tune_worker() -> None:
    """Reduce GC and allocation overhead, which rivals a short task's work in a reused worker."""
    # Spark collects garbage after each task, which walks all loaded modules unless they are frozen.
    if len(gc.get_objects()) > _MAX_UNFROZEN_OBJECTS:
        gc.freeze()
    # Freeing a large array raises glibc's mmap threshold, so memory is reused between blocks.
    np.empty(_REUSED_BYTES, np.uint8)


def _unbundle_histograms(
    bundle_histograms: np.ndarray,
    bin_counts: Sequence[int],
    bundles: Sequence[Sequence[int]],
) -> np.ndarray:
    """Marginalise each bundle's histogram by node and code into feature histograms by node and bin."""
    feature_histograms = {}
    for histogram, bundle in zip(bundle_histograms, bundles, strict=True):
        remaining = histogram.reshape(-1, MAX_BINS)[
            :, : math.prod(bin_counts[feature] for feature in bundle)
        ]
        for feature in bundle[:-1]:
            joint = remaining.reshape(len(remaining), bin_counts[feature], -1)
            feature_histograms[feature], remaining = np.einsum(
                "nbr->nb", joint
            ), np.einsum("nbr->nr", joint)
        feature_histograms[bundle[-1]] = remaining
    return np.hstack(
        [feature_histograms[feature] for feature in range(len(bin_counts))]
    )


def _total(partial_sums: RDD) -> np.ndarray:
    """Sum the per-partition lists of arrays element-wise."""

    def merge(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
        return [np.add(*pair, dtype=float) for pair in zip(left, right, strict=True)]

    use_tree_reduce = partial_sums.getNumPartitions() > _MAX_SUMS_TO_DRIVER
    return np.array(
        (
            partial_sums.treeReduce(merge)
            if use_tree_reduce
            else partial_sums.reduce(merge)
        ),
        float,
    )


def _grow_tree(
    blocks: RDD, layout: BinLayout, depth: int, slope: float, weight: float
) -> Tree:
    """Fit one tree, level by level, to ``slope`` times the residuals."""
    tree = Tree.blank(weight, depth)
    bin_counts = layout.widths
    counts, nodes, parent_histograms = tree.moments[0], np.array([1]), {}
    for level in range(max(depth, 1)):
        is_larger_sibling = np.isin(nodes ^ 1, nodes) & (
            counts[nodes] + nodes % 2 > counts[nodes ^ 1]
        )
        use_subtraction = is_larger_sibling & layout.lean
        aggregated = _histograms(
            blocks, tree, level, nodes[~use_subtraction], layout, slope
        )
        node_histograms = dict(
            zip(nodes[~use_subtraction], aggregated.swapaxes(0, 1), strict=True)
        )
        node_histograms |= {
            node: parent_histograms[node // 2] - node_histograms[node ^ 1]
            for node in nodes[use_subtraction]
        }
        histograms = np.stack([node_histograms[node] for node in nodes], axis=1)
        # Histogram subtraction can leave rounding errors in empty bins.
        histograms[1:] *= histograms[0] > 0
        left, right = _split_moments(histograms, bin_counts)
        if level == 0:
            first_split = np.argmax(np.array(bin_counts) > 1)
            tree.moments[: len(left), 1] = (
                left[:, 0, first_split] + right[:, 0, first_split]
            )
        if level == depth or not len(
            nodes := _split(tree, nodes, left, right, bin_counts)
        ):
            break
        parent_histograms = node_histograms
    return tree


def _split_moments(
    histograms: np.ndarray, bin_counts: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right moments of splitting after each bin, by node and bin."""
    prefix_sums = [
        histogram.cumsum(axis=2)
        for histogram in np.split(histograms, np.cumsum(bin_counts)[:-1], axis=2)
    ]
    return np.dstack(prefix_sums), np.dstack(
        [prefix_sum[..., -1:] - prefix_sum for prefix_sum in prefix_sums]
    )


def _split_gains(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each split's variance reduction, using the child means if squares are unavailable."""
    count = parents[0]
    if len(left) == len(parents):
        parent_variance = variance(parents)
        return (
            parent_variance
            - left[0] / count * variance(left)
            - right[0] / count * variance(right)
        )
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * (mean_diff / count) ** 2
    # Discard spurious gains: rounding can make the means differ even if all residuals are equal.
    return gains * (gains > np.finfo(float).eps * (parents[1] / count) ** 2)


def _split(
    tree: Tree,
    nodes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    bin_counts: Sequence[int],
) -> np.ndarray:
    """Apply each node's best split if its gain is positive, and return the splittable children."""
    gains = _split_gains(tree.moments[:, nodes, None], left, right)
    gains[np.minimum(left[0], right[0]) < MIN_ROWS_PER_LEAF] = 0
    splittable = np.flatnonzero(gains.max(axis=1) > 0)
    parents = nodes[splittable]
    best_splits = gains[splittable].argmax(axis=1)
    tree.feature[parents] = np.repeat(np.arange(len(bin_counts)), bin_counts)[
        best_splits
    ]
    tree.bin[parents] = np.concatenate(
        [np.arange(num_bins) for num_bins in bin_counts]
    )[best_splits]
    tree.gain[parents] = gains[splittable, best_splits]
    tree.moments[: len(left), 2 * parents] = left[:, splittable, best_splits]
    tree.moments[: len(right), 2 * parents + 1] = right[:, splittable, best_splits]
    children = np.union1d(2 * parents, 2 * parents + 1)
    if len(left) < len(tree.moments):
        return children
    return children[np.abs(variance(tree.moments[:, children])) >= np.finfo(float).eps]
