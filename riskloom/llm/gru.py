"""A bidirectional gated recurrent network (Cho et al. 2014) with attention pooling, in NumPy.

Inputs have shape (step, feature, window). Both directions are batched into the same matrix
multiplications, so each time step takes only a few operations on contiguous memory.
"""

from typing import NamedTuple

import numpy as np

_MASKED = np.float32(-1e9)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass(NamedTuple):
    """Per-window ``logits`` and the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


class BiGru(NamedTuple):
    """Model weights. Gate weights stack both directions, with reset, update and candidate rows."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    query: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiGru":
        """Create a randomly initialized model for training."""
        weights = (
            rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
            rng.normal(0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)),
            np.zeros((2, 3 * hidden_size, 1)),
            np.zeros(2 * hidden_size),
            np.zeros(2 * hidden_size),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def forward(self, inputs: np.ndarray, mask: np.ndarray) -> ForwardPass:
        """Run the forward pass on a batch of windows, ignoring steps where ``mask`` is false."""
        hidden_size = self.from_state.shape[2]
        inputs = np.stack([inputs, inputs[::-1]], axis=1)
        update_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        history = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype
        )
        steps = []
        for step, state in enumerate(history[:-1]):
            input_proj = self.from_input @ inputs[step] + self.gate_bias
            state_proj = self.from_state @ state
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:] * update_mask[step]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * state_proj[:, -hidden_size:]
            )
            history[step + 1] = state + update * (candidate - state)
            steps.append(
                (state, reset, update, candidate, state_proj[:, -hidden_size:])
            )

        states = np.concatenate([history[1:, 0], history[:0:-1, 1]], axis=1)
        energy = np.where(mask, self.query @ states, _MASKED)
        attention = np.exp(energy - energy.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,thb->hb", attention, states)
        return ForwardPass(
            self.readout @ pooled + self.bias, inputs, steps, states, attention, pooled
        )

    def backward(
        self, cache: ForwardPass, d_logits: np.ndarray
    ) -> tuple["BiGru", np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        d_pooled = np.outer(self.readout, d_logits)
        d_attention = np.einsum("hb,thb->tb", d_pooled, cache.states)
        d_energy = cache.attention * (
            d_attention - (cache.attention * d_attention).sum(axis=0)
        )
        d_states = (
            cache.attention[:, None] * d_pooled
            + d_energy[:, None] * self.query[:, None]
        )
        d_forward, d_reverse = np.split(d_states, 2, axis=1)
        d_history = np.stack([d_forward, d_reverse[::-1]], axis=1)

        d_from_state = np.zeros_like(self.from_state)
        d_state = 0
        d_input_proj = []
        for step in reversed(range(len(cache.steps))):
            state, reset, update, candidate, state_proj = cache.steps[step]
            d_state = d_state + d_history[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_state_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            d_from_state += d_state_proj @ state.mT
            d_state = d_state * (1 - update) + self.from_state.mT @ d_state_proj

        d_input_proj = np.stack(d_input_proj[::-1])
        d_inputs = self.from_input.mT @ d_input_proj
        gradients = BiGru(
            from_input=(d_input_proj @ cache.inputs.mT).sum(axis=0),
            from_state=d_from_state,
            gate_bias=d_input_proj.sum(axis=(0, 3))[..., None],
            query=np.einsum("tb,thb->h", d_energy, cache.states),
            readout=cache.pooled @ d_logits,
            bias=d_logits.sum(keepdims=True),
        )
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba 2015). Updates the given weights in place."""

    def __init__(self, weights: list[np.ndarray], learning_rates: list[float]):
        self.weights = weights
        self.rates = learning_rates
        self.steps = 0
        self.moments = [np.zeros((2, *param.shape), param.dtype) for param in weights]

    def step(self, gradients: list[np.ndarray], pace: float = 1.0) -> None:
        """Apply one optimization step, scaling each learning rate by ``pace``."""
        self.steps += 1
        pace *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, lr, (first_moment, second_moment), gradient in zip(
            self.weights, self.rates, self.moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= pace * lr * first_moment / (np.sqrt(second_moment) + 1e-6)
