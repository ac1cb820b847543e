"""A linear-chain conditional random field over tag scores (Lafferty, McCallum and Pereira, 2001).

Tag 0 is "outside" and is the implicit start and end state. Transition scores lie between ``-MAX_PENALTY`` and 0,
and the outside-to-outside score is 0. These bounds let ``candidate_positions`` prove that most characters are
outside without decoding them.
"""

import numpy as np

MAX_PENALTY = 8.0

_CONFIDENT_MARGIN = 1.0
# Summed over this many characters, a confident margin outweighs the penalty for leaving and re-entering a span.
_CONTEXT_RADIUS = int(2 * MAX_PENALTY / _CONFIDENT_MARGIN) + 1


def constrain_transitions(transitions: np.ndarray) -> None:
    """Clip transition scores to their allowed values in place."""
    transitions.clip(-MAX_PENALTY, 0, out=transitions)
    transitions[0, 0] = 0


def loss_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the tags' negative log-likelihood with respect to the scores and transitions.

    ``scores`` has shape (steps, tags, windows) and ``tags`` has shape (steps, windows).
    """
    num_tags = len(transitions)
    exp_transitions = np.exp(transitions)
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
    forward = np.empty_like(exp_scores)
    backward = np.empty_like(exp_scores)
    forward_in = exp_transitions[0][:, None]
    backward_in = exp_transitions[:, 0][:, None]
    for step in range(len(scores)):
        for message, weighted in (
            (forward[step], forward_in * exp_scores[step]),
            (backward[~step], backward_in * exp_scores[~step]),
        ):
            np.divide(weighted, weighted.sum(axis=0), out=message)
        forward_in = exp_transitions.T @ forward[step]
        backward_in = exp_transitions @ backward[~step]

    beta = np.concatenate(
        [
            exp_transitions @ backward[1:],
            np.broadcast_to(exp_transitions[:, 0][:, None], exp_scores[:1].shape),
        ]
    )
    forward /= (forward * beta).sum(axis=1, keepdims=True)
    marginals = forward * beta
    expected_counts = exp_transitions * (
        forward[:-1] @ backward[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    expected_counts[0] += marginals[0].sum(axis=1)
    expected_counts[:, 0] += marginals[-1].sum(axis=1)
    path = np.pad(tags.astype(int), ((1, 1), (0, 0)))
    observed_counts = np.bincount(
        (path[:-1] * num_tags + path[1:]).ravel(), minlength=num_tags**2
    ).reshape(num_tags, num_tags)
    return (
        marginals - (tags[:, None] == np.arange(num_tags)[:, None]),
        expected_counts - observed_counts,
    )


def margin_loss_gradients(scores: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Return the gradients of an auxiliary cross-entropy loss on characters labelled "outside".

    The CRF likelihood alone can rely on transitions to keep them outside, which would leave their margins too
    small for ``candidate_positions`` to prune them.
    """
    probs = np.exp(scores - scores.max(axis=1, keepdims=True))
    probs /= probs.sum(axis=1, keepdims=True)
    probs[:, 0] -= 1
    return probs * (tags == 0)[:, None]


def candidate_positions(margins: np.ndarray) -> np.ndarray:
    """Return the positions where the best path may have a tag other than "outside".

    ``margins`` is the "outside" score minus the best other score at each position. Positions far from any low
    margin are guaranteed to be outside. Both ends count as uncertain, since the text may continue beyond them.
    """
    uncertain = np.concatenate(
        [[-1], np.flatnonzero(margins < _CONFIDENT_MARGIN), [len(margins)]]
    )
    ends = (uncertain + _CONTEXT_RADIUS + 1).clip(max=len(margins))
    counts = ends - np.maximum(
        uncertain - _CONTEXT_RADIUS, np.concatenate([[0], ends[:-1]])
    )
    return np.repeat(ends - counts.cumsum(), counts) + np.arange(counts.sum())


def viterbi_decode(
    scores: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path over ascending ``positions``, treating all other positions as "outside".

    ``scores`` has shape (positions, tags). Each run of consecutive positions is an independent chain. All chains
    are decoded as one batch, sorted by descending length.
    """
    starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(positions))
    order = np.argsort(-lengths)
    starts, lengths = starts[order], lengths[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for step, batch_size in enumerate(batch_sizes):
        rows = starts[:batch_size] + step
        path_scores = best_scores[:batch_size, None, :] + transitions.T
        backpointers[rows], best_scores[:batch_size] = (
            path_scores.argmax(axis=2),
            path_scores.max(axis=2) + scores[rows],
        )

    tags = np.empty(len(positions), int)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(len(batch_sizes))):
        rows = starts[: batch_sizes[step]] + step
        tags[rows] = current_tags[: len(rows)]
        current_tags[: len(rows)] = backpointers[rows, tags[rows]]
    return tags
