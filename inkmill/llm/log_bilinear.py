"""A log-bilinear model for next-unit prediction, trained with noise-contrastive estimation (NCE).

The predicted embedding is the sum of the context embeddings, each transformed by a position-specific matrix. An
outcome's score is its dot product with that prediction plus a bias (Mnih and Teh, "A fast and simple algorithm for
training neural probabilistic language models", 2012).

The output is a two-level hierarchical softmax (class, then unit within the class), which is far cheaper to normalise
than a full softmax. A context embedding is the sum of the unit and class embeddings, so rare units back off to the class.
"""

import numpy as np

from inkmill.llm.arrays import lengths_to_offsets, row_indices, ragged_arange

LEARNING_RATE = 0.15
STEP_TOKENS = 2048

# Each token group in a step gets its own noise samples: noise classes, and noise units from the group's single class.
GROUP_TOKENS = 64
NOISE_CLASSES = 16
CLASSMATE_TOKENS = 8
NOISE_UNITS = 4

_SCORING_BATCH_SIZE = 512

# `exp` overflows float32 for inputs much larger than this.
_MAX_EXPONENT = 80


class _ScatterAdder:
    """Scatter-adds vectors into contiguous float tables of up to `rows` by `width`, accumulating duplicate indices."""

    def __init__(self, rows: int, width: int):
        # Scatter cost per element is the same for any dtype, so pack two floats into one complex number.
        self._kind, width = (
            (np.float32, width) if width % 2 else (np.complex64, width // 2)
        )
        self._cells = np.arange(rows * width).reshape(rows, width)

    def __call__(
        self, table: np.ndarray, rows: np.ndarray, vectors: np.ndarray
    ) -> None:
        flat_indices = self._cells.take(rows, axis=0).ravel()
        np.add.at(
            table.reshape(-1).view(self._kind),
            flat_indices,
            vectors.ravel().view(self._kind),
        )


def _group_indices_by_key(keys: np.ndarray, num_keys: int) -> list[np.ndarray]:
    """Return the indices at which each value in `range(num_keys)` occurs in `keys`."""
    order = np.argsort(keys.astype(np.min_scalar_type(num_keys)), kind="stable")
    return np.split(order, np.cumsum(np.bincount(keys, minlength=num_keys))[:-1])


def _sample_categorical(
    probabilities: np.ndarray, shape: tuple[int, ...], rng: np.random.Generator
) -> np.ndarray:
    """Draw independent samples from the categorical distribution given by `probabilities`."""
    return rng.permutation(
        row_indices(rng.multinomial(np.prod(shape), probabilities))
    ).reshape(shape)


def _sigmoid_complement_inplace(logits: np.ndarray) -> np.ndarray:
    """Compute `1 - sigmoid(logits)` in place."""
    np.exp(np.minimum(logits, _MAX_EXPONENT, out=logits), out=logits)
    logits += 1
    return np.reciprocal(logits, out=logits)


class _Softmax:
    """A prior-weighted softmax over the dot products of output embeddings with a predicted embedding."""

    def __init__(self, outputs: np.ndarray, priors: np.ndarray):
        self._outputs = outputs.T.copy()
        self._priors = priors.astype(np.float32)

    def chances(self, predicted: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
        """Return the probability of the target outcome for each predicted embedding."""
        scores = predicted @ self._outputs
        # NumPy vectorises `exp` on more processors than `exp2`.
        np.exp(scores, out=scores)
        return (
            scores[np.arange(len(scores)), targets]
            * self._priors[targets]
            / (scores @ self._priors)
        )


class LogBilinear:
    """A model over units with the given `frequencies` and `classes`, initialised to the unigram distribution.

    `state` holds everything training updates: the weights in row 0 and AdaGrad's accumulated squared gradients in row 1.
    The embedding tables have one row per unit, then one per class. An extra input row is the start-of-text padding.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        classes: np.ndarray,
        context: int,
        dimensions: int,
    ):
        class_freqs = np.bincount(classes, frequencies)
        self._noise = np.concatenate(
            (frequencies / class_freqs[classes], class_freqs / class_freqs.sum())
        )
        self._classes = classes
        self._class_count = len(class_freqs)
        self._context = context
        num_rows = len(self._noise)
        self._shapes = (
            (num_rows + 1, dimensions),
            (context * dimensions, dimensions),
            (num_rows, dimensions),
            (num_rows,),
        )
        offsets = lengths_to_offsets(
            [np.prod(shape) for shape in self._shapes]
        ).tolist()
        self._slices = list(map(slice, offsets, offsets[1:]))
        self._add_rows = _ScatterAdder(num_rows + 1, dimensions)
        self.state = np.zeros((2, offsets[-1]), np.float32)
        inputs, positions, _, _ = self._parts(self.state[0])
        inputs[len(classes) :] = np.random.default_rng(0).normal(
            0, 0.1, (len(class_freqs) + 1, dimensions)
        )
        positions[:] = np.tile(np.eye(dimensions), (context, 1))
        self.state[1] = 10.0

    def _parts(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, output embeddings and biases (log-frequency offsets)."""
        return [
            flat_params[param_slice].reshape(shape)
            for param_slice, shape in zip(self._slices, self._shapes)
        ]

    def _embeddings(self, inputs: np.ndarray) -> np.ndarray:
        """Return each unit's context embedding (unit plus class), followed by the start-of-text padding embedding."""
        num_units = len(self._classes)
        return np.concatenate(
            (
                inputs[:num_units] + inputs.take(num_units + self._classes, axis=0),
                inputs[-1:],
            )
        )

    def _histories(self, unit_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the padded context window preceding each unit in a ragged array, most recent unit first."""
        offsets = lengths_to_offsets(lengths + self._context)
        indices = ragged_arange(offsets[:-1] + self._context, lengths)
        padded = np.full(
            offsets[-1], len(self._classes), np.min_scalar_type(len(self._classes))
        )
        padded[indices] = unit_ids
        return np.column_stack(
            [padded[indices - lag] for lag in range(1, self._context + 1)]
        )

    def gradient(
        self,
        contexts: np.ndarray,
        unit_ids: np.ndarray,
        noise_classes: np.ndarray,
        noise_units: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood for the target `unit_ids` and their classes.

        Each row of a noise array covers an equal-sized contiguous group of targets. Targets that share a `noise_units`
        row must belong to the same class.
        """
        inputs, positions, outputs, biases = self._parts(self.state[0])
        gradient = np.zeros(self.state.shape[1], np.float32)
        num_units = len(self._classes)
        grad_inputs, grad_positions, grad_outputs, grad_biases = self._parts(gradient)
        context_embeddings = (
            self._embeddings(inputs).take(contexts, axis=0).reshape(len(unit_ids), -1)
        )
        predicted = context_embeddings @ positions

        # A score includes the outcome's log frequency, which cancels against the noise distribution.
        nce_biases = biases - np.float32(np.log(noise_units.shape[1]))
        nce_biases[num_units:] = biases[num_units:] - np.log(noise_classes.shape[1])

        def backprop_outcomes(
            outcomes: np.ndarray, is_noise: np.ndarray | int
        ) -> np.ndarray:
            """Accumulate output and bias gradients, and return the gradient with respect to the predicted embeddings.

            Each row of `outcomes` is shared by a whole group, which allows matrix products and a single scatter-add.
            """
            grouped = predicted.reshape(len(outcomes), -1, predicted.shape[1])
            outcome_embeddings = outputs.take(outcomes, axis=0)
            grad_logits = _sigmoid_complement_inplace(
                outcome_embeddings @ grouped.mT + nce_biases.take(outcomes)[..., None]
            )
            grad_logits -= is_noise
            self._add_rows(grad_outputs, outcomes, grad_logits @ grouped)
            grad_biases[:] += np.bincount(
                outcomes.ravel(), np.einsum("gnt->gn", grad_logits).ravel(), len(biases)
            )
            return (grad_logits.mT @ outcome_embeddings).reshape(predicted.shape)

        target_embeddings = outputs.take(unit_ids, axis=0)
        grad_target_logits = _sigmoid_complement_inplace(
            np.einsum("td,td->t", predicted, target_embeddings)
            + nce_biases.take(unit_ids)
        )
        grad_biases += np.bincount(unit_ids, grad_target_logits, len(biases))
        grad_target_logits = grad_target_logits.repeat(
            target_embeddings.shape[1]
        ).reshape(target_embeddings.shape)
        self._add_rows(grad_outputs, unit_ids, grad_target_logits * predicted)
        grad_predicted = np.multiply(
            grad_target_logits, target_embeddings, out=target_embeddings
        )

        group_size = len(unit_ids) // len(noise_units)
        class_and_noise = np.column_stack(
            (num_units + self._classes[unit_ids[::group_size]], noise_units)
        )
        is_noise = np.ones((class_and_noise.shape[1], group_size), np.float32)
        is_noise[0] = 0
        grad_predicted += backprop_outcomes(class_and_noise, is_noise)
        grad_predicted += backprop_outcomes(num_units + noise_classes, 1)
        grad_positions[:] = context_embeddings.T @ grad_predicted
        grad_embeddings = np.zeros((num_units + 1, inputs.shape[1]), np.float32)
        self._add_rows(grad_embeddings, contexts, grad_predicted @ positions.T)
        grad_inputs[:num_units], grad_inputs[-1] = (
            grad_embeddings[:-1],
            grad_embeddings[-1],
        )
        self._add_rows(grad_inputs, num_units + self._classes, grad_embeddings[:-1])
        return gradient

    def _classmates(
        self, unit_ids: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shuffle token indices into single-class groups, and sample noise units from each group's class.

        The last group of each class is padded with tokens from its first group.
        """
        groups, noise = [], []
        by_class = (
            _group_indices_by_key(classes, self._class_count)
            for classes in (self._classes, self._classes[unit_ids])
        )
        for class_units, indices in zip(*by_class):
            num_groups = -(-len(indices) // CLASSMATE_TOKENS)
            groups.append(
                np.resize(rng.permutation(indices), (num_groups, CLASSMATE_TOKENS))
            )
            noise.append(
                class_units[
                    _sample_categorical(
                        self._noise[class_units], (num_groups, NOISE_UNITS), rng
                    )
                ]
            )
        return np.concatenate(groups), np.concatenate(noise)

    def learn(
        self, unit_ids: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad epoch over a ragged array of units in shuffled order, padding the last minibatch."""
        contexts, (groups, noise_units) = self._histories(
            unit_ids, lengths
        ), self._classmates(unit_ids, rng)
        num_steps = -(-groups.size // STEP_TOKENS)
        class_probs = self._noise[len(self._classes) :]
        batches = np.resize(
            rng.permutation(len(groups)), (num_steps, STEP_TOKENS // CLASSMATE_TOKENS)
        )
        class_samples = _sample_categorical(
            class_probs, (num_steps, STEP_TOKENS // GROUP_TOKENS, NOISE_CLASSES), rng
        )
        (weights, sum_squared_grads), buffer = self.state, np.empty_like(self.state[0])
        for batch, noise_classes in zip(batches, class_samples):
            indices = groups[batch].ravel()
            gradient = self.gradient(
                contexts.take(indices, axis=0),
                unit_ids[indices],
                noise_classes,
                noise_units[batch],
            )
            sum_squared_grads += np.multiply(gradient, gradient, out=buffer)
            gradient /= np.sqrt(sum_squared_grads, out=buffer)
            gradient *= LEARNING_RATE
            weights += gradient

    def log_probabilities(
        self, unit_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each unit given its context, normalised over all units."""
        inputs, positions, outputs, biases = self._parts(self.state[0])
        embeddings = self._embeddings(inputs)
        contexts = self._histories(unit_ids, lengths)
        priors = self._noise * np.exp(biases)
        num_units = len(self._classes)
        class_softmax = _Softmax(outputs[num_units:], priors[num_units:])
        probabilities = np.empty(len(unit_ids))
        by_class = (
            _group_indices_by_key(classes, self._class_count)
            for classes in (self._classes, self._classes[unit_ids])
        )
        for class_id, (class_units, indices) in enumerate(zip(*by_class)):
            unit_softmax = _Softmax(outputs[class_units], priors[class_units])
            for start in range(0, len(indices), _SCORING_BATCH_SIZE):
                batch = indices[start : start + _SCORING_BATCH_SIZE]
                predicted = (
                    embeddings.take(contexts.take(batch, axis=0), axis=0).reshape(
                        len(batch), -1
                    )
                    @ positions
                )
                unit_probs = (
                    unit_softmax.chances(
                        predicted, np.searchsorted(class_units, unit_ids[batch])
                    )
                    if len(class_units) > 1
                    else 1
                )
                probabilities[batch] = (
                    class_softmax.chances(predicted, class_id) * unit_probs
                )
        return np.log(probabilities)
