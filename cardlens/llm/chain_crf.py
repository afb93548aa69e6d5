"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO span tagging."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_EPOCHS = 5
_LEARNING_RATE = 0.3
_WEIGHT_PENALTY = 0.003
# Small transition scores let most tokens be tagged from their emission scores alone; see ``ChainCrf.viterbi``.
_TRANSITION_PENALTY = 3.0


class Sequences(NamedTuple):
    """Concatenated token sequences with the given ``lengths``. Each row of ``features`` has one feature ID per token."""

    features: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """Emission weights per feature and tag, plus tag transition scores. Sequences start and end in ``OUTSIDE``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[Sequences, np.ndarray]], n_features: int
    ) -> "ChainCrf":
        """Maximise the L2-regularised conditional log likelihood of each batch's tags with AdaGrad."""
        model = cls(
            np.zeros((n_features, len(TAGS)), np.float32),
            np.zeros((len(TAGS), len(TAGS)), np.float32),
        )
        parameters = (model.weights, model.transitions)
        penalties = (_WEIGHT_PENALTY, _TRANSITION_PENALTY)
        sq_sums = [np.full_like(param, 0.01) for param in parameters]
        for sequences, tags in [*batches] * _EPOCHS:
            gradients = model.gradients(sequences, tags)
            for param, gradient, penalty, sq_sum in zip(
                parameters, gradients, penalties, sq_sums, strict=True
            ):
                # Clip so that the large early gradients of frequent features don't collapse their learning rate.
                clipped_grad = np.clip(gradient - penalty * param, -1, 1)
                sq_sum += clipped_grad**2
                param += _LEARNING_RATE * clipped_grad / np.sqrt(sq_sum)
        return model

    def scores(self, sequences: Sequences) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in sequences.features
        )

    def gradients(
        self, sequences: Sequences, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log likelihood gradient: observed counts minus expected counts from forward-backward."""
        lengths = sequences.lengths
        steps = np.arange(lengths.max() + 2)
        is_token = (steps > 0) & (steps <= lengths[:, None])
        # One row per sequence, padded at both ends with positions constrained to OUTSIDE.
        observed = np.zeros((*is_token.shape, len(TAGS)))
        observed[..., OUTSIDE] = 1
        potentials = observed.copy()
        scores = self.scores(sequences).astype(float)
        potentials[is_token] = np.exp(scores - scores.max(axis=1, keepdims=True))
        observed[is_token] = np.eye(len(TAGS))[tags]

        exp_transitions = np.exp(self.transitions)
        forward = potentials.copy()
        backward = potentials.copy()
        for step in steps[1:]:
            forward[:, step] = _normalise(
                potentials[:, step] * (forward[:, step - 1] @ exp_transitions)
            )
            backward[:, ~step] = _normalise(
                potentials[:, ~step] * (backward[:, -step] @ exp_transitions.T)
            )
        expected = _normalise(
            forward[:, :-1, :, None] * exp_transitions * backward[:, 1:, None, :],
            axis=(2, 3),
        )
        residuals = observed[:, :-1, :, None] * observed[:, 1:, None, :] - expected

        token_grads = np.tile(
            residuals.sum(axis=2)[is_token[:, 1:]].T, len(sequences.features)
        )
        weight_grads = [
            np.bincount(sequences.features.ravel(), grads, len(self.weights))
            for grads in token_grads
        ]
        return np.column_stack(weight_grads), residuals.sum(axis=(0, 1))

    def viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring tags for sequences of the given ``lengths``.

        If a token's ``OUTSIDE`` score leads by more than any two transitions can offset, it is ``OUTSIDE`` on the best
        path. This prunes nearly all tokens, and the remaining runs are decoded together in a vectorised pass.
        """
        two_step_scores = self.transitions[:, :, None] + self.transitions
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE]]).max(axis=(0, 2))
        span_upper_bound = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        candidates = np.flatnonzero(span_upper_bound >= scores[:, OUTSIDE])
        sequence_ids = np.searchsorted(np.cumsum(lengths), candidates, side="right")
        run_offsets = np.flatnonzero(np.diff(candidates + sequence_ids, prepend=-2) > 1)
        starts = candidates[run_offsets]
        sizes = np.diff(run_offsets, append=len(candidates))

        best = self.transitions[OUTSIDE] + scores[starts].astype(float)
        backpointers = np.zeros(scores.shape, np.uint8)
        for step in range(1, sizes.max(initial=0)):
            active = np.flatnonzero(sizes > step)
            path_scores = best[active, :, None] + self.transitions
            backpointers[starts[active] + step] = path_scores.argmax(axis=1)
            best[active] = path_scores.max(axis=1) + scores[starts[active] + step]

        tags = np.full(len(scores), OUTSIDE, np.uint8)
        tags[starts + sizes - 1] = (best + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for step in range(sizes.max(initial=0) - 1, 0, -1):
            positions = starts[sizes > step] + step
            tags[positions - 1] = backpointers[positions, tags[positions]]
        return tags


def _normalise(values: np.ndarray, axis: int | tuple[int, ...] = -1) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
