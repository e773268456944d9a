"""A log-bilinear model of symbol sequences (Mnih and Hinton, 2007), trained by noise-contrastive estimation.

The embeddings of the two preceding symbols are multiplied by position-specific matrices and summed into a predicted
vector. A symbol's score is the dot product of that prediction and its output embedding, plus its bias and log prior.
Training only has to distinguish real symbols from noise (Mnih and Teh, 2012). Scoring uses the exact softmax.
"""

from collections.abc import Iterator

import numpy as np

from courtform.llm.ragged import Ragged, span_indexes

BOUNDARY_SYMBOL = 0
NOISE_SAMPLES = 16
BATCH_SIZE = 1024

_LEARNING_RATE = 0.1


def build_trigrams(sequences: Ragged) -> np.ndarray:
    """Return a 3 x n array of the symbols at t-2, t-1 and t. Each sequence is left-padded with boundary symbols."""
    padded = sequences.framed(before=[BOUNDARY_SYMBOL, BOUNDARY_SYMBOL])
    indices = span_indexes(padded.offsets[:-1], sequences.lengths)
    return np.stack([padded.values[shift:][indices] for shift in range(3)]).astype(
        np.int32
    )


class LogBilinear:
    """A log-bilinear model whose weights are views of one flat parameter vector, which tasks exchange and average."""

    def __init__(
        self, prior: np.ndarray, dimensions: int, parameters: np.ndarray | None = None
    ):
        self.prior, self.dimensions = prior, dimensions
        self.parameters = (
            self._initial() if parameters is None else parameters.astype(np.float32)
        )
        self._inputs, self._outputs, self._places, self._bias = self._views(
            self.parameters
        )

    def train(self, chunks: Iterator[np.ndarray], rng: np.random.Generator) -> int:
        """Run one in-place AdaGrad pass over chunks from ``build_trigrams``. Return the number of trigrams seen."""
        squared_grads = np.ones_like(self.parameters)
        prior_cdf = np.cumsum(self.prior)
        num_examples = 0
        for chunk in chunks:
            shuffled = chunk[:, rng.permutation(chunk.shape[1])]
            for start in range(0, chunk.shape[1], BATCH_SIZE):
                quantiles = (
                    np.arange(NOISE_SAMPLES) + rng.random(NOISE_SAMPLES)
                ) / NOISE_SAMPLES
                noise = np.searchsorted(prior_cdf, quantiles * prior_cdf[-1])
                gradient = self.gradient(shuffled[:, start : start + BATCH_SIZE], noise)
                squared_grads += gradient**2
                self.parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grads)
            num_examples += chunk.shape[1]
        return num_examples

    def gradient(self, batch: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the noise-contrastive loss. All examples in a batch share the ``noise`` symbols.

        The noise is sampled from the prior, so the log prior cancels out of every logit.
        """
        gradient = np.zeros_like(self.parameters)
        input_grad, output_grad, position_grad, bias_grad = self._views(gradient)
        context = batch[:2].T.reshape(-1)
        targets = batch[2]
        context_vectors = self._inputs.take(context, axis=0).reshape(len(targets), -1)
        predicted = context_vectors @ self._places
        target_vectors = self._outputs.take(targets, axis=0)
        noise_vectors = self._outputs.take(noise, axis=0)
        shifted_bias = self._bias - np.float32(np.log(len(noise)))
        target_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors)
                + shifted_bias.take(targets)
            )
            - 1
        )
        noise_errors = _sigmoid(predicted @ noise_vectors.T + shifted_bias.take(noise))

        prediction_grad = (
            target_errors[:, None] * target_vectors + noise_errors @ noise_vectors
        )
        position_grad += context_vectors.T @ prediction_grad
        _scatter_add_rows(input_grad, context, prediction_grad @ self._places.T)
        _scatter_add_rows(output_grad, targets, target_errors[:, None] * predicted)
        _scatter_add_rows(output_grad, noise, noise_errors.T @ predicted)
        np.add.at(bias_grad, targets, target_errors)
        np.add.at(bias_grad, noise, noise_errors.sum(axis=0))
        return gradient

    def _views(self, flat_params: np.ndarray) -> tuple[np.ndarray, ...]:
        num_symbols = len(self.prior)
        rows = flat_params[:-num_symbols].reshape(-1, self.dimensions)
        return (
            rows[:num_symbols],
            rows[num_symbols : 2 * num_symbols],
            rows[2 * num_symbols :],
            flat_params[-num_symbols:],
        )

    def _initial(self) -> np.ndarray:
        """Return the initial parameters. Output embeddings start at zero, so the untrained model equals the prior."""
        num_symbols = len(self.prior)
        dimensions = self.dimensions
        flat_params = np.zeros(
            2 * (num_symbols + dimensions) * dimensions + num_symbols, np.float32
        )
        input_embeddings, _, position_weights, _ = self._views(flat_params)
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        position_weights[:] = np.tile(np.eye(dimensions), (2, 1)) / 2
        return flat_params

    def place_scores(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the additive score matrices for positions t-2 and t-1, indexed by context symbol and next symbol."""
        lag2, lag1 = (
            (self._inputs @ weights @ self._outputs.T).astype(float)
            for weights in np.split(self._places, 2)
        )
        return lag2, lag1 + self._bias + np.log(self.prior)


class NormalisedScorer:
    """Computes exact log probabilities. Scores are sums of two terms, so one matrix product normalises all contexts."""

    def __init__(self, prior: np.ndarray, dimensions: int, parameters: np.ndarray):
        self._older, self._newer = LogBilinear(
            prior, dimensions, parameters
        ).place_scores()
        self._log_totals = np.log(np.exp(self._older) @ np.exp(self._newer).T)

    def log_probabilities(self, sequences: Ragged) -> Ragged:
        """Return the natural log probability of each symbol given the two preceding symbols."""
        lag2, lag1, targets = build_trigrams(sequences)
        scores = self._older[lag2, targets] + self._newer[lag1, targets]
        return Ragged(scores - self._log_totals[lag2, lag1], sequences.offsets)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -60)))


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = row_indices[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))
