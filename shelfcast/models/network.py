"""A small dense neural network used by forecasters, generators and critics."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Multiply rows in fixed-size blocks. Otherwise BLAS would handle the trailing rows of a batch
# differently, and identical inputs would produce outputs that differ by rounding error.
_BLOCK_ROWS = 192


class DenseNetwork:
    """A multilayer perceptron with a ReLU after each layer; a single layer is a linear model.

    ``sizes`` lists the layer widths from input to output. Parameters are stored in one flat vector
    so that replicas can be averaged. ``layers`` holds one matrix view of it per layer, with the
    biases in the last row. Critics set ``clamp_output=False`` to leave their score unbounded.
    """

    def __init__(
        self,
        sizes: Sequence[int],
        parameters: Sequence[float],
        clamp_output: bool = True,
    ) -> None:
        self.sizes = tuple(sizes)
        self.parameters = np.array(parameters, dtype=float).ravel()
        self.clamp_output = clamp_output
        shapes = [(n_inputs + 1, n_units) for n_inputs, n_units in pairwise(self.sizes)]
        chunks = np.split(
            self.parameters, np.cumsum([rows * cols for rows, cols in shapes])[:-1]
        )
        self.layers = [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]

    @classmethod
    def random(
        cls, sizes: Sequence[int], rng: np.random.Generator, clamp_output: bool = True
    ) -> "DenseNetwork":
        """Initialize a network with small random weights and zero biases."""
        layers = [
            np.append(
                rng.uniform(-1, 1, n_inputs * n_units) / np.sqrt(n_inputs),
                np.zeros(n_units),
            )
            for n_inputs, n_units in pairwise(sizes)
        ]
        return cls(sizes, np.concatenate(layers), clamp_output)

    def __reduce__(self):
        return type(self), (self.sizes, self.parameters, self.clamp_output)

    def __call__(self, *inputs: np.ndarray) -> np.ndarray:
        """Run a forward pass on a batch, concatenating multiple inputs column-wise."""
        batch = np.hstack(inputs)
        if batch.shape[1] != self.sizes[0]:
            raise ValueError(
                f"the model takes {self.sizes[0]} inputs, got {batch.shape[1]}"
            )
        padded = np.pad(batch, ((0, -len(batch) % _BLOCK_ROWS), (0, 0)))
        blocks = self.activations(padded.reshape(-1, _BLOCK_ROWS, self.sizes[0]))[-1]
        outputs = blocks.reshape(-1, self.sizes[-1])[: len(batch)]
        return np.maximum(outputs, 0) if self.clamp_output else outputs

    def to_document(self) -> dict:
        """Serialize the network to a dict that ``DenseNetwork(**document)`` can restore."""
        return {
            "sizes": list(self.sizes),
            "parameters": self.parameters.tolist(),
            "clamp_output": self.clamp_output,
        }

    def activations(self, batch: np.ndarray) -> list[np.ndarray]:
        """Return the input to each layer, followed by the unclamped output."""
        values = [batch]
        for depth, layer in enumerate(self.layers, 1):
            output = values[-1] @ layer[:-1]
            output += layer[-1]
            if depth < len(self.layers):
                # np.maximum is several times faster against a zero matrix than against a scalar.
                np.maximum(output, np.zeros(output.shape[-2:]), out=output)
            values.append(output)
        return values

    def slopes(
        self, activations: list[np.ndarray], output_grad: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate to get the loss gradients for the input and each layer's pre-activation."""
        grads = self._result_slopes(activations, output_grad)
        return [grads[0] @ self.layers[0][:-1].T, *grads]

    def gradient(
        self, activations: list[np.ndarray], output_grad: np.ndarray
    ) -> np.ndarray:
        """Return the loss gradient with respect to ``parameters``, in the same flat layout."""
        param_grads = []
        for layer_input, grad in zip(
            activations, self._result_slopes(activations, output_grad)
        ):
            param_grads += [layer_input.T @ grad, grad.sum(0)]
        return np.concatenate(param_grads, axis=None)

    def _result_slopes(
        self, activations: list[np.ndarray], output_grad: np.ndarray
    ) -> list[np.ndarray]:
        grads = [output_grad]
        for depth in reversed(range(1, len(self.layers))):
            # Unlike ``@``, ``dot`` uses BLAS even for a single-unit layer.
            grad = np.dot(grads[0], self.layers[depth][:-1].T)
            grad *= activations[depth] > 0
            grads.insert(0, grad)
        return grads


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a network's parameters in place."""

    def __init__(
        self,
        network: DenseNetwork,
        learning_rate: float,
        betas: tuple[float, float] = (0.9, 0.999),
    ) -> None:
        self._parameters = network.parameters
        self._rate = learning_rate
        self._betas = betas
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step using ``gradient``."""
        beta1, beta2 = self._betas
        self._steps += 1
        self._mean = beta1 * self._mean + (1 - beta1) * gradient
        self._square = beta2 * self._square + (1 - beta2) * gradient**2
        step_size = (
            self._rate * np.sqrt(1 - beta2**self._steps) / (1 - beta1**self._steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)
