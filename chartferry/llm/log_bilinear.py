"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are projected linearly to a predicted vector. A candidate's score is the dot
product of its output embedding with that vector, plus a bias. Probabilities are factored as
P(class) * P(symbol | class), so normalising takes two small matrix products rather than one over
the whole vocabulary. Each factor is trained to distinguish the target from noise samples drawn
from the unigram distribution, which requires no normalisation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chartferry.llm.arrays import owners, find_run_offsets, sum_runs

ROWS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class Hyperparameters:
    """Model size and training settings."""

    context: int = 3
    dimensions: int = 16
    classes: int = 32
    noise_samples: int = 8
    batch_tokens: int = 8_192
    learning_rate: float = 0.1
    # Lowers the initial Adagrad step sizes, so that a symbol's first few updates are small.
    damping: float = 10.0


class LogBilinear:
    """A language model over symbols whose ``counts`` are positive and in descending order.

    Symbol ``len(counts)`` pads the context before the start of a text.
    """

    def __init__(self, counts: np.ndarray, settings: Hyperparameters):
        self.settings = settings
        self.symbols = len(counts)
        # Classes with equal sums of square-root frequency minimise the work per token.
        sqrt_counts = np.sqrt(counts)
        quantiles = (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum()
        self._class_bounds = find_run_offsets(
            (quantiles * settings.classes).astype(int)
        )
        self._class_of = owners(self._class_bounds)
        totals = sum_runs(counts, self._class_bounds)
        # The output layer holds the symbols, followed by the classes.
        noise_probs = np.concatenate(
            [counts / totals[self._class_of], totals / totals.sum()]
        )
        self._noise_starts = np.cumsum(noise_probs) - noise_probs
        self._prior = np.log(noise_probs).astype(np.float32)

        dim = settings.dimensions
        rng = np.random.default_rng(0)
        inputs = rng.normal(0, 0.1, (self.symbols + 1, dim))
        projection = np.tile(np.eye(dim), (settings.context, 1))
        outputs = rng.normal(0, 0.1, (len(noise_probs), dim))
        params = [inputs, projection, outputs, np.zeros(len(noise_probs))]
        self._shapes = [param.shape for param in params]
        self.weights = np.concatenate([param.ravel() for param in params]).astype(
            np.float32
        )

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's preceding context, within the texts delimited by ``offsets``."""
        positions = np.arange(len(symbols)) + self.settings.context * (
            owners(offsets) + 1
        )
        padded = np.full(
            len(symbols) + self.settings.context * len(offsets), self.symbols, np.int32
        )
        padded[positions] = symbols
        return np.column_stack(
            [padded[positions - i - 1] for i in range(self.settings.context)]
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural logarithm of each symbol's exactly normalised probability."""
        inputs, projection, outputs, biases = self._split(self.weights)
        logit_biases = (biases + self._prior)[:, None]
        order = self._order(symbols)
        log_probs = np.zeros(len(symbols))
        for start in range(0, len(order), ROWS_PER_BATCH):
            batch = order[start : start + ROWS_PER_BATCH]
            predicted = (
                inputs.take(contexts[batch], axis=0).reshape(len(batch), -1)
                @ projection
            )
            for rows, candidates, targets in self._choices(symbols[batch]):
                logits = outputs[candidates] @ predicted[rows].T
                logits += logit_biases[candidates]
                logits -= logits.max(axis=0)
                target_logits = logits[
                    targets - candidates.start, np.arange(len(targets))
                ]
                log_probs[batch[rows]] += target_logits - np.log(
                    np.exp(logits, out=logits).sum(axis=0)
                )
        return log_probs

    def train(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        sum_squares: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one Adagrad epoch, accumulating the squared gradients in ``sum_squares``."""
        num_steps = -(-len(symbols) // self.settings.batch_tokens)
        for step in range(num_steps):
            batch = step + num_steps * self._order(symbols[step::num_steps])
            grad = self.gradient(contexts[batch], symbols[batch], rng)
            sum_squares += grad * grad
            grad *= self.settings.learning_rate / np.sqrt(
                sum_squares + self.settings.damping
            )
            self.weights = self.weights + grad

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive objective for examples sorted by symbol.

        The prior in a score is the noise distribution, so it cancels from the log-odds of data
        versus noise. Noise samples are shared across the batch.
        """
        inputs, projection, outputs, biases = self._split(self.weights)
        grad = np.zeros_like(self.weights)
        d_inputs, d_projection, d_outputs, d_biases = self._split(grad)
        embedded = inputs.take(contexts, axis=0).reshape(len(symbols), -1)
        predicted = embedded @ projection
        nce_biases = biases - np.float32(np.log(self.settings.noise_samples))

        target_vectors = outputs.take(symbols, axis=0)
        target_errors = _sigmoid(
            -np.einsum("ij,ij->i", predicted, target_vectors) - nce_biases[symbols]
        )
        d_predicted = target_vectors * target_errors[:, None]
        starts = find_run_offsets(symbols)[:-1]
        d_outputs[symbols[starts]] = np.add.reduceat(
            predicted * target_errors[:, None], starts
        )
        d_biases[symbols[starts]] = np.add.reduceat(target_errors, starts)

        # Apart from their target symbols, all rows of a class are scored on the same few outputs.
        shared_ids = self._shared_outputs(rng)
        vectors = outputs[shared_ids]
        shared_biases = nce_biases[shared_ids]
        d_vectors = np.zeros_like(vectors)
        d_shared_biases = np.zeros_like(shared_biases)
        row_offsets = np.searchsorted(symbols, self._class_bounds)
        for class_id in np.flatnonzero(np.diff(row_offsets)):
            rows = slice(row_offsets[class_id], row_offsets[class_id + 1])
            errors = -_sigmoid(
                vectors[class_id] @ predicted[rows].T + shared_biases[class_id, :, None]
            )
            errors[0] += 1
            d_predicted[rows] += errors.T @ vectors[class_id]
            d_vectors[class_id], d_shared_biases[class_id] = errors @ predicted[
                rows
            ], errors.sum(axis=1)
        np.add.at(d_outputs, shared_ids, d_vectors)
        np.add.at(d_biases, shared_ids, d_shared_biases)

        d_projection += embedded.T @ d_predicted
        d_embedded = np.split(projection @ d_predicted.T, self.settings.context)
        for context_ids, columns in zip(contexts.T, d_embedded):
            _scatter_add(d_inputs, context_ids, columns)
        return grad

    def _order(self, symbols: np.ndarray) -> np.ndarray:
        return np.argsort(
            symbols.astype(np.min_scalar_type(self.symbols)), kind="stable"
        )

    def _choices(
        self, sorted_symbols: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the rows, candidate outputs and targets of the class and within-class softmaxes."""
        classes = self.symbols + self._class_of[sorted_symbols]
        yield slice(0, len(sorted_symbols)), slice(
            self.symbols, len(self._prior)
        ), classes
        row_offsets = np.searchsorted(sorted_symbols, self._class_bounds)
        class_offsets = self._class_bounds
        for class_id in np.flatnonzero(
            (np.diff(row_offsets) > 0) & (np.diff(class_offsets) > 1)
        ):
            rows = slice(row_offsets[class_id], row_offsets[class_id + 1])
            yield rows, slice(
                class_offsets[class_id], class_offsets[class_id + 1]
            ), sorted_symbols[rows]

    def _shared_outputs(self, rng: np.random.Generator) -> np.ndarray:
        """Return each class's output id, then stratified samples of classes and of its symbols."""
        num_samples = self.settings.noise_samples
        classes = np.arange(self.symbols, len(self._prior))
        # Each noise distribution sums to one, and the distribution over classes comes last.
        cdf_offsets = np.arange(len(classes) + 1)[:, None]
        points = (
            cdf_offsets
            + (np.arange(num_samples) + rng.random(cdf_offsets.shape)) / num_samples
        )
        samples = np.searchsorted(self._noise_starts, points, side="right") - 1
        return np.column_stack(
            [classes, np.tile(samples[-1], (len(classes), 1)), samples[:-1]]
        )

    def _split(self, flat: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([np.prod(shape) for shape in self._shapes])
        return [
            param.reshape(shape)
            for param, shape in zip(np.split(flat, ends), self._shapes)
        ]


def _scatter_add(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
    """Add in place to ``rows``, which may repeat. NumPy is much faster one column at a time."""
    rows = rows.astype(np.intp)
    for sums, column in zip(table.T, columns):
        np.add.at(sums, rows, column)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
