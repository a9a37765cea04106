"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The model predicts vocabulary ids (units): first the class, then the unit within that class. Texts
are processed in batches, one window of time steps at a time. Arrays have shape (step, feature,
batch) and are updated in place wherever possible for cache locality.
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cohortline.llm.arrays import counts_to_offsets
from cohortline.llm.learning import Adam, Weights, init_random_weights

# Terminates every text. As an input, it resets the hidden state for the next text.
EOS_ID = 0

_SCORING_CELLS = 8192
_SCORING_BATCH_SIZE = 1024
_MAX_SCORING_WINDOW = 1024
_FEWEST_LANES, _MOST_LANES = 4, 512
_TARGET_UPDATES = 128
# Below this magnitude, exp(logit) neither overflows nor underflows in float32.
_MAX_SAFE_LOGIT = 80


class _ForwardCache(NamedTuple):
    """Activations saved by the forward pass for the backward pass.

    Attributes:
        reads: the cell input, made of the embedding, a bias input of 1 and the previous state.
        values: the update gate, reset gate, reset-gated recurrent term and candidate state.
        states: the hidden state after each step.
    """

    reads: np.ndarray
    values: np.ndarray
    states: np.ndarray


class _SoftmaxOutput(NamedTuple):
    """Unnormalised probabilities and target indices for a layer's ``rows`` at positions ``part``."""

    layer: str
    rows: slice
    part: slice
    odds: np.ndarray
    truth: np.ndarray


@dataclass(frozen=True)
class Gru:
    """A GRU language model. Biases are stored as the weights of a constant input of 1.

    Attributes:
        weights: ``gates`` computes both gates, ``input`` and ``recurrent`` the candidate state,
            and ``classes`` and ``members`` the two softmaxes.
        ranks: each unit's row in ``members``, which is sorted by descending frequency.
        class_starts: the row offset of each class in ``members``.
    """

    weights: Weights
    ranks: np.ndarray
    class_starts: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, hidden: int, classes: int) -> "Gru":
        """Initialise a model that predicts the unigram distribution.

        Each class covers an equal share of the square-root frequencies. This puts frequent units
        in small classes and minimises the expected size of the second softmax.
        """
        order = np.argsort(-frequencies, kind="stable")
        sorted_freqs = frequencies[order]
        cum_sqrt_freqs = np.append(0, np.sqrt(sorted_freqs).cumsum())
        class_starts = np.unique(
            cum_sqrt_freqs.searchsorted(np.linspace(0, cum_sqrt_freqs[-1], classes + 1))
        )
        class_freqs = np.add.reduceat(sorted_freqs, class_starts[:-1])

        def init_bias_only_layer(probs: np.ndarray) -> np.ndarray:
            return np.pad(np.log(probs)[:, None], ((0, 0), (hidden, 0))).astype(
                np.float32
            )

        rng = np.random.default_rng(0)
        weights = {
            "embedding": init_random_weights(rng, 0.3, len(sorted_freqs), hidden),
            "gates": init_random_weights(rng, hidden**-0.5, 2 * hidden, 2 * hidden + 1),
            "input": init_random_weights(rng, hidden**-0.5, hidden, hidden + 1),
            "recurrent": init_random_weights(rng, hidden**-0.5, hidden, hidden),
            "classes": init_bias_only_layer(class_freqs / sorted_freqs.sum()),
            "members": init_bias_only_layer(
                sorted_freqs / np.repeat(class_freqs, np.diff(class_starts))
            ),
        }
        return cls(weights, np.argsort(order).astype(np.uint16), class_starts)

    def flattened(self) -> np.ndarray:
        """Return all weights as a single flat vector."""
        return np.concatenate([values.reshape(-1) for values in self.weights.values()])

    def with_weights(self, flat_weights: np.ndarray) -> "Gru":
        """Return a model of the same shape with weights copied from a flat vector."""
        split_points = counts_to_offsets(
            [values.size for values in self.weights.values()]
        )[1:-1]
        pairs = zip(
            self.weights.items(),
            np.split(flat_weights.copy(), split_points),
            strict=True,
        )
        return replace(
            self, weights={name: new.reshape(old.shape) for (name, old), new in pairs}
        )

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        recurrent = self.weights["recurrent"]
        return np.zeros((recurrent.shape[1], batch_size), recurrent.dtype)

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        (num_steps, batch_size), hidden = inputs.shape, len(state)
        feature_dims = (2 * hidden + 1, 4 * hidden, hidden)
        cache = _ForwardCache(
            *(
                np.empty((num_steps, dim, batch_size), state.dtype)
                for dim in feature_dims
            )
        )
        cache.reads[:, :hidden] = (
            self.weights["embedding"].take(inputs, axis=0).swapaxes(1, 2)
        )
        cache.reads[:, hidden] = 1
        # Halve the gate weights because sigmoid(x) = (1 + tanh(x / 2)) / 2.
        half_gate_weights = self.weights["gates"] / 2
        carry_masks = (inputs != EOS_ID).astype(state.dtype)
        for cell_input, activations, next_state, carry_mask in zip(
            *cache, carry_masks, strict=True
        ):
            prev_state = np.multiply(state, carry_mask, out=cell_input[hidden + 1 :])
            update, reset, recurrent_term, candidate = activations.reshape(
                4, hidden, -1
            )
            gates = np.matmul(
                half_gate_weights, cell_input, out=activations[: 2 * hidden]
            )
            np.matmul(self.weights["recurrent"], prev_state, out=recurrent_term)
            np.matmul(self.weights["input"], cell_input[: hidden + 1], out=candidate)
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            recurrent_term *= reset
            candidate += recurrent_term
            state = np.subtract(
                prev_state, np.tanh(candidate, out=candidate), out=next_state
            )
            state *= update
            state += candidate
        return cache

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, valid_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[_SoftmaxOutput]]:
        """Return valid positions sorted by target rank, their bias-augmented states and softmaxes."""
        ranks = self.ranks.take(targets[valid_mask])
        rank_order = np.argsort(ranks, kind="stable")
        order = np.flatnonzero(valid_mask)[rank_order]
        ranks = ranks[rank_order]
        augmented_states = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
        augmented_states[:, :, :-1] = states.swapaxes(1, 2)
        augmented_states = augmented_states.reshape(targets.size, -1).take(
            order, axis=0
        )

        # Compute the index of each target in the flattened output of its softmax.
        bounds = ranks.searchsorted(self.class_starts)
        positions = np.arange(len(order))
        class_counts = np.diff(bounds)
        class_targets = (
            np.repeat(np.arange(len(class_counts)) * len(order), class_counts)
            + positions
        )
        block_offsets = self.class_starts[:-1] * class_counts + bounds[:-1]
        member_targets = (
            ranks * np.repeat(class_counts, class_counts)
            + positions
            - np.repeat(block_offsets, class_counts)
        )
        softmax_specs = [("classes", slice(None), slice(None), class_targets)]
        for rows, (start, end) in zip(
            pairwise(self.class_starts), pairwise(bounds), strict=True
        ):
            if start < end:
                softmax_specs.append(
                    (
                        "members",
                        slice(*rows),
                        slice(start, end),
                        member_targets[start:end],
                    )
                )

        # Hidden states lie in [-1, 1], so the L1 norm of each weight row bounds its logit.
        logit_bound = max(
            np.abs(self.weights[name]).sum(axis=1).max()
            for name in ("classes", "members")
        )
        softmaxes = []
        for layer, rows, position_slice, target_indices in softmax_specs:
            logits = self.weights[layer][rows] @ augmented_states[position_slice].T
            if logit_bound > _MAX_SAFE_LOGIT:
                logits -= logits.max(axis=0)
            softmaxes.append(
                _SoftmaxOutput(
                    layer,
                    rows,
                    position_slice,
                    np.exp(logits, out=logits),
                    target_indices,
                )
            )
        return order, augmented_states, softmaxes

    def _totals(
        self, units: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each text. Texts must be sorted by descending length."""
        log_probs = np.zeros(len(starts))
        state = self.blank_state(len(starts))
        offset = 0
        while batch_size := np.count_nonzero(lengths > offset):
            window = min(
                _SCORING_CELLS // batch_size, _MAX_SCORING_WINDOW, lengths[0] - offset
            )
            steps = np.arange(offset - 1, offset + window)[:, None]
            # Each text is preceded by an EOS; the first text wraps around to the last text's EOS.
            batch = units.take(starts[:batch_size] + steps, mode="wrap")
            cache = self._forward(batch[:-1], state[:, :batch_size])
            order, _, softmaxes = self._predict(
                cache.states, batch[1:], steps[1:] < lengths[:batch_size]
            )
            probs = np.ones(len(order))
            for softmax in softmaxes:
                probs[softmax.part] *= softmax.odds.take(
                    softmax.truth
                ) / softmax.odds.sum(axis=0)
            log_probs[:batch_size] += np.bincount(
                order % batch_size, np.log10(probs), batch_size
            )
            state, offset = cache.states[-1], offset + window
        return log_probs

    def log_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each full text, carrying hidden state across windows."""
        lengths = np.diff(offsets)
        log_probs = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for indices in np.split(
            longest_first, range(_SCORING_BATCH_SIZE, len(lengths), _SCORING_BATCH_SIZE)
        ):
            log_probs[indices] = self._totals(units, offsets[indices], lengths[indices])
        return log_probs

    def _output_gradients(
        self, states: np.ndarray, softmaxes: list[_SoftmaxOutput]
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of both softmax layers and of their input states."""
        gradients = {
            name: np.zeros_like(self.weights[name]) for name in ("classes", "members")
        }
        grad_states = np.zeros_like(states[:, :-1])
        for layer, rows, position_slice, grad_logits, target_indices in softmaxes:
            grad_logits *= 1 / grad_logits.sum(axis=0)
            grad_logits.reshape(-1)[target_indices] -= 1
            np.dot(grad_logits, states[position_slice], out=gradients[layer][rows])
            grad_states[position_slice] += (
                grad_logits.T @ self.weights[layer][rows, :-1]
            )
        return gradients, grad_states

    def _recurrent_gradients(
        self, inputs: np.ndarray, cache: _ForwardCache, grad_states: np.ndarray
    ) -> Weights:
        """Backpropagate the state gradients through time, stopping at the start of the window.

        The cached activations are overwritten with their pre-activation gradients.
        """
        weights = self.weights
        hidden = grad_states.shape[1]
        grad_carry = 0
        gradients = {
            name: np.zeros_like(weights[name])
            for name in ("gates", "input", "recurrent")
        }
        grad_embedded = np.empty((hidden, *inputs.shape), grad_states.dtype)
        carry_masks = (inputs != EOS_ID).astype(grad_states.dtype)
        steps = list(
            zip(
                *cache,
                grad_states,
                grad_embedded.swapaxes(0, 1),
                carry_masks,
                strict=True,
            )
        )
        for (
            cell_input,
            activations,
            next_state,
            grad_state,
            grad_input,
            carry_mask,
        ) in reversed(steps):
            update, reset, recurrent_term, candidate = activations.reshape(
                4, hidden, -1
            )
            grad_state += grad_carry
            grad_carry = grad_state * update
            grad_candidate = np.subtract(grad_state, grad_carry, out=grad_state)
            np.multiply(
                np.subtract(next_state, candidate, out=update),
                grad_candidate,
                out=update,
            )
            candidate *= candidate
            candidate *= grad_candidate
            grad_pre_tanh = np.subtract(grad_candidate, candidate, out=candidate)
            grad_recurrent = np.multiply(grad_pre_tanh, reset, out=grad_state)
            np.multiply(
                np.subtract(grad_pre_tanh, grad_recurrent, out=reset),
                recurrent_term,
                out=reset,
            )
            gradients["gates"] += activations[: 2 * hidden] @ cell_input.T
            gradients["input"] += grad_pre_tanh @ cell_input[: hidden + 1].T
            gradients["recurrent"] += grad_recurrent @ cell_input[hidden + 1 :].T
            grad_cell_input = np.matmul(
                weights["gates"].T, activations[: 2 * hidden], out=cell_input
            )
            np.add(
                grad_cell_input[:hidden],
                weights["input"].T[:hidden] @ grad_pre_tanh,
                out=grad_input,
            )
            grad_carry += grad_cell_input[hidden + 1 :]
            grad_carry += weights["recurrent"].T @ grad_recurrent
            grad_carry *= carry_mask

        flat_inputs = inputs.reshape(-1).astype(np.intp)
        grad_per_unit = [
            np.bincount(flat_inputs, row.reshape(-1), len(self.ranks))
            for row in grad_embedded
        ]
        return gradients | {
            "embedding": np.stack(grad_per_unit, axis=1, dtype=grad_states.dtype)
        }

    def gradients(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        valid_mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of one window's mean cross-entropy, and the final hidden state."""
        cache = self._forward(inputs, state)
        order, states, softmaxes = self._predict(cache.states, targets, valid_mask)
        gradients, grad_sorted_states = self._output_gradients(states, softmaxes)
        grad_states = np.zeros((inputs.size, len(state)), state.dtype)
        grad_states[order] = grad_sorted_states
        grad_states = np.ascontiguousarray(
            grad_states.reshape(*inputs.shape, -1).swapaxes(1, 2)
        )
        gradients |= self._recurrent_gradients(inputs, cache, grad_states)
        return {
            name: grad_sum / len(order) for name, grad_sum in gradients.items()
        }, cache.states[-1]

    def learn(
        self, units: np.ndarray, optimiser: Adam, window: int, learning_rate: float
    ) -> None:
        """Train for one epoch on EOS-terminated texts, truncating BPTT to ``window`` steps.

        Small inputs use a smaller batch size so that they still yield enough gradient updates.
        """
        batch_size = int(
            np.clip(
                len(units) // (window * _TARGET_UPDATES), _FEWEST_LANES, _MOST_LANES
            )
        )
        sequence_length = -(-len(units) // batch_size)
        state = self.blank_state(batch_size)
        for offset in range(0, sequence_length, window):
            steps = np.arange(offset - 1, min(offset + window, sequence_length))[
                :, None
            ]
            indices = np.arange(batch_size) * sequence_length + steps
            batch = units.take(indices, mode="wrap")
            gradients, state = self.gradients(
                batch[:-1], batch[1:], indices[1:] < len(units), state
            )
            optimiser.step(gradients, learning_rate)
