"""Linear SVM with naive Bayes features (Wang and Manning, "Baselines and Bigrams", 2012)."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortline.llm import arrays
from cohortline.llm.learning import sigmoid

WORD_ORDERS, SHAPE_ORDERS = 2, 3

# Prior mean of the slope and intercept that map a margin to log odds.
_PRIOR_CALIBRATION = np.array([3.0, 0.0])
_GRADIENT_TOLERANCE = 0.05


def _build_char_class_table() -> np.ndarray:
    """Map each byte to a representative of its character class; punctuation maps to itself."""
    table = np.arange(256, dtype=np.uint64)
    table[0x80:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        table[list(chars.encode())] = ord(chars[0])
    return table


_CHAR_CLASSES = _build_char_class_table()


def extract_ngram_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text, and their row offsets.

    Features are n-grams of words and of word shapes. A shape encodes the classes of the first and
    last characters and whether the word repeats the previous one, so it captures layout regardless
    of vocabulary.
    """
    data, byte_offsets = arrays.to_byte_buffers(texts)
    starts, ends = arrays.find_runs(~arrays.WHITESPACE_MASK[data], byte_offsets)
    offsets = starts.searchsorted(byte_offsets)
    is_first = arrays.ranges(0, np.diff(offsets)) == 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~is_first

    words = arrays.hash_spans(data, starts, ends)
    shapes = (_CHAR_CLASSES[data[starts]] << 9) | (_CHAR_CLASSES[data[ends - 1]] << 1)
    shapes |= words == lag(words)
    ngrams = []
    for tokens, max_order in ((words, WORD_ORDERS), (shapes, SHAPE_ORDERS)):
        hashes = np.zeros_like(tokens)
        for _ in range(max_order):
            hashes = arrays.mix64(lag(hashes) * arrays.GOLDEN_RATIO_64 + tokens)
            ngrams.append((((hashes >> 32) * num_buckets) >> 32).astype(np.int32))
    flat_ngrams = np.stack(ngrams, axis=1).reshape(-1)
    features, _, offsets = arrays.unique_per_row(flat_ngrams, offsets * len(ngrams))
    return features, offsets


def log_count_ratios(counts: np.ndarray, min_documents: int) -> np.ndarray:
    """Compute each feature's log-count ratio of class 1 to class 0 from its document frequencies.

    Each feature is smoothed with a pseudocount of two, split in proportion to the class totals, so
    low counts shrink the log ratio towards 0 even with imbalanced classes. Features that occur in
    fewer than ``min_documents`` documents get 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    negative, positive = np.log(counts / totals + 2 / totals.sum())
    return ((positive - negative) * (counts.sum(axis=0) >= min_documents)).astype(
        np.float32
    )


def scale_features(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Weight the binary features by their log-count ratios and L2-normalise each text's vector."""
    values = ratios[features]
    norms = np.sqrt(arrays.row_sums(values * values, offsets))
    return values / np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets))


def fit_linear_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Minimise ``(|w|^2 + b^2) / 2 + cost * hinge loss`` by dual coordinate descent.

    Each step solves exactly for one example's dual variable (Hsieh et al., 2008), which converges
    for any data. Examples stuck at a bound leave the active set until the others have converged.

    Args:
        vectors: for each example, its distinct feature indices and their values.
        labels: -1 or 1 for each example.
    """
    weights, bias = np.zeros(num_features), 0.0
    duals = [0.0] * len(vectors)
    labels = labels.tolist()
    curvatures = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    all_indices = list(range(len(vectors)))
    active = all_indices
    while True:
        max_gradient, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            (features, values), label, dual = vectors[i], labels[i], duals[i]
            gradient = label * (float(weights[features] @ values) + bias) - 1
            duals[i] = min(max(dual - gradient / curvatures[i], 0.0), cost)
            if delta := (duals[i] - dual) * label:
                weights[features] += delta * values
                bias += delta
                max_gradient = max(max_gradient, abs(gradient))
                next_active.append(i)
        if max_gradient < _GRADIENT_TOLERANCE and active is all_indices:
            return weights, bias
        active = all_indices if max_gradient < _GRADIENT_TOLERANCE else next_active


def to_sparse_vectors(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return one scaled ``(indices, values)`` vector per text, as ``fit_linear_svm`` expects."""
    values = scale_features(features, offsets, ratios)
    return [
        (features[start:end], values[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of a logistic calibration (Platt scaling) with a Gaussian prior.

    Steps use an upper bound on the Hessian, so each one improves the fit.
    """
    design_matrix = np.stack([margins, np.ones_like(margins)], axis=1)
    inverse_hessian = np.linalg.inv(design_matrix.T @ design_matrix / 4 + np.eye(2))
    coeffs = _PRIOR_CALIBRATION.copy()
    while True:
        gradient = (
            design_matrix.T @ (sigmoid(design_matrix @ coeffs) - labels)
            + coeffs
            - _PRIOR_CALIBRATION
        )
        if np.abs(gradient).max() < 1e-3:
            return coeffs
        coeffs -= inverse_hessian @ gradient
