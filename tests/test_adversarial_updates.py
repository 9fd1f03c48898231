"""Tests that adversarial training skips unneeded matrix products without changing the result."""

import numpy as np
import pytest
from shelfcast.models.network import Adam, DenseNetwork
from shelfcast.models.training_set import Block, seeded_rng


def make_random_examples(spec, n):
    rng = seeded_rng(3)
    return Block(
        rng.random((n, spec.condition_width)), rng.random((n, spec.forecast_horizon))
    )


def reference_gradient_penalty(critic, inputs, horizon):
    activations = critic.activations(inputs)
    input_grad, *layer_grads = critic.slopes(activations, np.ones((len(inputs), 1)))
    input_grad[:, horizon:] = 0
    grad_norm = np.linalg.norm(input_grad, axis=1, keepdims=True)
    delta = (
        2 * (grad_norm - 1) / np.maximum(grad_norm, 1e-12) * input_grad / len(inputs)
    )
    param_grads = []
    for layer, outputs, layer_grad in zip(critic.layers, activations[1:], layer_grads):
        param_grads += [delta.T @ layer_grad, np.zeros(layer.shape[1])]
        delta = delta @ layer[:-1] * (outputs > 0)
    return np.mean((grad_norm - 1) ** 2), np.concatenate(param_grads, axis=None)


def reference_train_epoch(gan, settings, rng, examples):
    """Train for one epoch with full backpropagation and return the summed metrics."""
    generator = gan.generator
    critic = gan.critic
    horizon = examples.targets.shape[1]
    generator_optimizer = Adam(generator, settings.lr_g, (0.0, 0.9))
    critic_optimizer = Adam(critic, settings.lr_d, (0.0, 0.9))

    def generate(conditions):
        noise = rng.standard_normal((len(conditions), settings.noise_dim))
        generator_acts = generator.activations(np.hstack([noise, conditions]))
        return generator_acts, np.hstack(
            [np.maximum(generator_acts[-1], 0), conditions]
        )

    def evaluate_critic(inputs, sign):
        critic_acts = critic.activations(inputs)
        loss = sign * critic_acts[-1]
        output_grad = np.full((len(inputs), 1), sign / len(inputs))
        if settings.objective == "logistic":
            loss, output_grad = np.logaddexp(0, loss), output_grad / (1 + np.exp(-loss))
        return critic_acts, output_grad, loss.sum()

    metric_sums = np.zeros(4)
    for conditions, targets in examples.batches(settings.batch_size, rng):
        for _ in range(settings.n_critic):
            real = np.hstack([targets, conditions])
            fake = generate(conditions)[1]
            critic_results, penalty = (
                evaluate_critic(real, -1),
                evaluate_critic(fake, 1),
            ), 0
            gradient = sum(
                critic.gradient(acts, output_grad)
                for acts, output_grad, _ in critic_results
            )
            if settings.objective == "gradient_penalty":
                alpha = rng.random((len(real), 1))
                penalty, penalty_grad = reference_gradient_penalty(
                    critic, alpha * real + (1 - alpha) * fake, horizon
                )
                gradient += settings.lambda_gp * penalty_grad
            critic_optimizer.step(gradient)
            if settings.objective == "weight_clipping":
                critic.parameters.clip(
                    -settings.clip_value, settings.clip_value, critic.parameters
                )
        generator_acts, fake = generate(conditions)
        critic_acts, output_grad, g_loss = evaluate_critic(fake, -1)
        generated_grad = critic.slopes(critic_acts, output_grad)[0][:, :horizon]
        generator_optimizer.step(
            generator.gradient(
                generator_acts, generated_grad * (generator_acts[-1] > 0)
            )
        )
        metric_sums += [
            *(acts[-1].sum() for acts, _, _ in critic_results),
            penalty * len(real),
            g_loss,
        ]
    return metric_sums


def track_multiplications(network):
    """Return a list that records the scalar multiplication count of each first-layer matmul."""
    multiplication_counts = []

    class CountingArray(np.ndarray):
        def __rmatmul__(self, other):
            multiplication_counts.append(len(other) * self.size)
            return other @ np.asarray(self)

    network.layers[0] = network.layers[0].view(CountingArray)
    return multiplication_counts


def test_gradient_is_not_backpropagated_to_input():
    rng = seeded_rng(1)
    network = DenseNetwork.random((9, 4, 2), rng)
    multiplication_counts = track_multiplications(network)
    network.gradient(network.activations(rng.random((5, 9))), np.ones((5, 2)))
    assert multiplication_counts == [5 * 9 * 4]
