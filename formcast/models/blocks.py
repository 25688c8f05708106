"""Per-block transforms and partial aggregates for all models being trained.

Rows are stored once; each model adds only a membership mask and residuals. Every aggregate has a
size independent of the row count and is additive across blocks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from formcast.models.packing import Packing

# Leaf values are quantized to multiples of this, which makes residual sums independent of order
# and the model independent of partitioning.
RESOLUTION = 2.0**-24
# Largest residual stored as int32, in units of RESOLUTION.
_LARGEST_NARROW = 2**31 - 1
# Values are rounded to this many significant bits to bound the number of distinct values counted.
_SIGNIFICANT_BITS = 11

# These are serialized on every pass, so they are plain tuples to minimize overhead.
# A model's row range within a block: start offset, bit-packed training membership mask,
# and residuals in units of RESOLUTION.
ModelSpan = tuple[int, np.ndarray, np.ndarray]
# A dictionary-encoded feature: its distinct values in a block, and each row's index into them.
EncodedColumn = tuple[np.ndarray, np.ndarray]
# Features, a hash of each row's key, and each model's span. A block starts with encoded
# values and labels, and holds packed bin indices and residuals during training.
Block = tuple[list[EncodedColumn] | np.ndarray, np.ndarray, dict[int, ModelSpan]]
# Row count, label sum, and per-feature value counts.
TrainingStats = tuple[int, float, list[tuple[np.ndarray, np.ndarray]]]
# The feature and cut (last bin sent left) of each split, and the value of each leaf.
BinnedTree = tuple[list[int], list[int], list[float]]
# A tree's subsampling multiplier and threshold, its splits so far, and the nodes to aggregate.
HistogramRequest = tuple[int, int, list[int], list[int], list[int]]
# For each ancestor of a node: its feature, its cut, and whether the node is in its right subtree.
Path = frozenset[tuple[int, int, int]]


def build_block(
    columns: np.ndarray, hashes: np.ndarray, labels: Mapping[int, np.ndarray]
) -> Block:
    """Build a block in which each model trains on the rows where its label isn't NaN.

    Rows are sorted by model membership, so each model's span contains few unused rows.
    """
    order = np.lexsort([np.isnan(model_labels) for model_labels in labels.values()])
    spans = {}
    for model_id, model_labels in labels.items():
        if len(rows := np.flatnonzero(~np.isnan(model_labels[order]))):
            span_labels = model_labels[order[rows[0] : rows[-1] + 1]]
            is_member = ~np.isnan(span_labels)
            scaled_labels = _downcast_residuals(
                np.where(is_member, span_labels, 0) / RESOLUTION
            )
            spans[model_id] = int(rows[0]), np.packbits(is_member), scaled_labels
    return (
        [_dictionary_encode(column[order]) for column in columns],
        hashes.view(np.uint64)[order],
        spans,
    )


def take_census(block: Block) -> dict[int, TrainingStats]:
    """Compute the statistics each model needs to choose bins. Feature values are rounded first."""
    columns, _, spans = block
    rounded = [
        np.unique(_reduce_precision(values), return_inverse=True)
        for values, _ in columns
    ]
    stats = {}
    for model_id, (offset, member_bits, labels) in spans.items():
        rows = offset + np.flatnonzero(np.unpackbits(member_bits))
        value_counts = []
        for (_, codes), (values, inverse) in zip(columns, rounded):
            counts = np.bincount(
                inverse, np.bincount(codes[rows], minlength=len(inverse))
            )
            value_counts.append((values[counts > 0], counts[counts > 0]))
        stats[model_id] = len(rows), labels.sum() * RESOLUTION, value_counts
    return stats


def merge_censuses(left: TrainingStats, right: TrainingStats) -> TrainingStats:
    """Merge the training statistics of two sets of rows."""
    row_counts, label_sums, feature_stats = zip(left, right)
    value_counts = []
    for partial_counts in zip(*feature_stats):
        values, counts = map(np.concatenate, zip(*partial_counts))
        distinct, inverse = np.unique(values, return_inverse=True)
        value_counts.append((distinct, np.bincount(inverse, counts)))
    return sum(row_counts), sum(label_sums), value_counts


def binned(
    block: Block,
    edges: Sequence[np.ndarray],
    bases: Mapping[int, float],
    packing: Packing,
) -> Block:
    """Convert feature values to bin indices and labels to initial residuals.

    Rows with the same model membership are sorted by their narrow words to save scans on each pass.
    """
    columns, hashes, spans = block
    packed = packing.pack(
        [_assign_bins(bounds, *column) for bounds, column in zip(edges, columns)]
    )
    order = np.lexsort(
        [*packed[packing.n_wide :], _membership_group_ids(spans.values(), len(hashes))]
    )
    residual_spans = {}
    for model_id, (offset, member_bits, labels) in spans.items():
        sorted_labels = labels.take(order[offset : offset + len(labels)] - offset)
        residual_spans[model_id] = (
            offset,
            member_bits,
            _downcast_residuals(sorted_labels - bases[model_id] / RESOLUTION),
        )
    return packed.take(order, axis=1), hashes.take(order), residual_spans


def advanced(
    block: Block, trees: Mapping[int, Sequence[BinnedTree]], packing: Packing
) -> Block:
    """Subtract tree predictions from each model's residuals, dropping models not in ``trees``."""
    packed, hashes, spans = block
    updated_spans = {}
    for model_id in spans.keys() & trees.keys():
        offset, member_bits, residuals = spans[model_id]
        if trees[model_id]:
            words = packed[:, offset : offset + len(residuals)]
            residuals = _downcast_residuals(
                _compute_residuals(trees[model_id], residuals, words, packing)
            )
        updated_spans[model_id] = offset, member_bits, residuals
    return packed, hashes, updated_spans


def histograms(
    block: Block,
    trees: Mapping[int, Sequence[BinnedTree]],
    questions: Mapping[int, HistogramRequest],
    packing: Packing,
    first_bins: Mapping[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Build a histogram of the subsampled rows for each requested model and node.

    Each bin is a complex number: the row count (real) and the residual sum after applying ``trees``
    (imaginary). The shared bins of all features are concatenated, and each model-specific bin
    starts at one of them. A node's rows are gathered once for all models that request it, which is
    common across backtest folds. Root nodes are scanned in place.
    """
    packed, hashes, spans = block
    result, outputs_by_node = {}, defaultdict(dict)
    for model_id in spans.keys() & questions.keys():
        draw, (features, cuts, nodes) = questions[model_id][:2], questions[model_id][2:]
        result[model_id] = np.zeros((len(nodes), len(first_bins[model_id])), complex)
        for node, node_histogram in zip(nodes, result[model_id]):
            outputs_by_node[draw, _path_to_node(node, features, cuts)][
                model_id
            ] = node_histogram
    for (draw, path), outputs in outputs_by_node.items():
        sub_block = packed, hashes, {model_id: spans[model_id] for model_id in outputs}
        for model_id, words, stored_residuals, mask in _iter_node_data(
            sub_block, draw, path, packing
        ):
            row_stats = _pack_counts_and_residuals(
                _compute_residuals(trees[model_id], stored_residuals, words, packing),
                mask,
            )
            sums = np.add.reduceat(
                packing.histogram(words, row_stats), first_bins[model_id]
            )
            counts, totals = _unpack_counts_and_totals(sums, len(row_stats))
            outputs[model_id].real, outputs[model_id].imag = counts, totals * RESOLUTION
    return result


def is_in_subsample(hashes: np.ndarray, multiplier: int, threshold: int) -> np.ndarray:
    """Return a mask of the rows in a tree's subsample."""
    return hashes * np.uint64(multiplier) <= np.uint64(threshold)


def _dictionary_encode(column: np.ndarray) -> EncodedColumn:
    encoded = pa.array(column).dictionary_encode()
    values = encoded.dictionary.to_numpy()
    return values, encoded.indices.to_numpy().astype(np.min_scalar_type(len(values)))


def _assign_bins(
    edges: np.ndarray, values: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    return (
        np.searchsorted(edges, values)
        .astype(np.min_scalar_type(len(edges)))
        .take(codes)
    )


def _membership_group_ids(spans: Iterable[ModelSpan], n_rows: int) -> np.ndarray:
    """Return a group ID per row that increments wherever model membership changes."""
    is_boundary = np.zeros(n_rows + 1, bool)
    for offset, member_bits, labels in spans:
        is_member = np.unpackbits(member_bits, count=len(labels)).view(bool)
        is_boundary[offset : offset + len(labels) + 1] |= np.diff(
            is_member, prepend=False, append=False
        )
    return is_boundary[:-1].cumsum()


def _reduce_precision(values: np.ndarray) -> np.ndarray:
    mantissas, exponents = np.frexp(values)
    return np.ldexp(
        np.round(np.ldexp(mantissas, _SIGNIFICANT_BITS)), exponents - _SIGNIFICANT_BITS
    )


def _downcast_residuals(residuals: np.ndarray) -> np.ndarray:
    """Downcast residuals to int32 if the conversion is lossless."""
    if residuals.dtype == np.int32:
        return residuals
    downcast = residuals.clip(-_LARGEST_NARROW, _LARGEST_NARROW).astype(np.int32)
    return downcast if (downcast == residuals).all() else residuals


def _path_to_node(node: int, features: Sequence[int], cuts: Sequence[int]) -> Path:
    """Return the path to ``node``, indexed from the left in the level below the given splits."""
    steps, index = [], len(features) + node
    while index:
        index, is_right = divmod(index - 1, 2)
        steps.append((features[index], cuts[index], is_right))
    return frozenset(steps)


def _iter_node_data(
    block: Block, draw: tuple[int, int], path: Path, packing: Packing
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray | None]]:
    """Yield each model's ID, packed words, stored residuals and row mask for a node.

    A mask of None includes all rows. The root has most rows, so masking is cheaper than gathering.
    """
    packed, hashes, spans = block
    if path:
        rows = _select_rows_on_path(path, list(spans.values()), packed, packing)
        rows = rows.compress(is_in_subsample(hashes.take(rows, mode="wrap"), *draw))
        packed = packed.take(rows, axis=1, mode="wrap")
    else:
        is_sampled = is_in_subsample(hashes, *draw)
    for model_id, (offset, member_bits, residuals) in spans.items():
        is_member = np.unpackbits(member_bits, count=len(residuals)).view(bool)
        bounds = offset, offset + len(residuals)
        row_slice = slice(*(rows.searchsorted(bounds) if path else bounds))
        if not path:
            yield model_id, packed[:, row_slice], residuals, is_sampled[
                row_slice
            ] & is_member
        elif len(indices := rows[row_slice] - offset):
            mask = None if is_member.all() else is_member.take(indices, mode="wrap")
            yield model_id, packed[:, row_slice], residuals.take(
                indices, mode="wrap"
            ), mask


def _select_rows_on_path(
    path: Path, spans: Sequence[ModelSpan], packed: np.ndarray, packing: Packing
) -> np.ndarray:
    """Return the indices of rows that follow ``path``, within the range covering all ``spans``."""
    start = min(offset for offset, _, _ in spans)
    row_slice = slice(
        start, max(offset + len(residuals) for offset, _, residuals in spans)
    )
    is_on_path = np.ones(row_slice.stop - start, bool)
    for feature, cut, is_right in path:
        goes_right = packing.exceeds(packed[:, row_slice], feature, cut)
        is_on_path &= goes_right if is_right else ~goes_right
    return np.flatnonzero(is_on_path) + start


def _compute_residuals(
    trees: Sequence[BinnedTree],
    stored_residuals: np.ndarray,
    packed: np.ndarray,
    packing: Packing,
) -> np.ndarray:
    """Subtract tree predictions from ``stored_residuals``, keeping int32 unless it may overflow."""
    residuals = stored_residuals
    for features, cuts, values in trees:
        deltas = np.divide(values, RESOLUTION)
        if residuals.dtype == np.int32:
            if (
                max(residuals.max(), -residuals.min()) + np.abs(deltas).max()
                <= _LARGEST_NARROW
            ):
                deltas = deltas.astype(np.int32)
        residuals = residuals - deltas.take(
            packing.leaves(packed, features, cuts), mode="wrap"
        )
    return residuals


def _pack_counts_and_residuals(
    residuals: np.ndarray, mask: np.ndarray | None
) -> np.ndarray:
    """Pack each row's residual and a count of 1 into one number, so a single scan sums both.

    Uses an integer with the count in its low bits if no sum can overflow, otherwise a complex
    number. Rows excluded by ``mask`` are 0.
    """
    bits, counts = len(residuals).bit_length(), 1
    if mask is not None:
        residuals, counts = residuals * mask, mask
    if residuals.dtype != np.int32 or np.abs(residuals).sum(dtype=np.int64) >= 2 ** (
        63 - bits
    ):
        return counts + 1j * residuals
    row_stats = np.left_shift(residuals, bits, dtype=np.int64)
    row_stats += counts
    return row_stats


def _unpack_counts_and_totals(
    sums: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    if sums.dtype == complex:
        return sums.real, sums.imag
    bits = n_rows.bit_length()
    return sums & ((1 << bits) - 1), sums >> bits
