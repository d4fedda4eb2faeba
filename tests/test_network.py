"""The network's gradients, fixed weights and weight storage."""

from __future__ import annotations

import numpy as np

from propensa.operators import network as nn


def _loss(p, x, r, y, pw):
    # Dropout off and a fixed generator make the training loss a plain function of p.
    loss, _, _ = nn.loss_and_grads(p, x, r, y, pw, np.random.default_rng(0), dropout=(0.0, 0.0, 0.0))
    return loss


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    p = nn.init_weights(num_regions=6, seed=5)
    x = rng.standard_normal((16, 17))
    r = rng.integers(0, 6, 16)
    y = (rng.random(16) < 0.3).astype(float)
    _, g, _ = nn.loss_and_grads(p, x, r, y, 4.0, np.random.default_rng(0), dropout=(0.0, 0.0, 0.0))
    h = 1e-6
    for key in nn.TRAINABLE:
        flat = p[key].ravel()
        for i in rng.choice(flat.size, size=min(5, flat.size), replace=False):
            old = flat[i]
            flat[i] = old + h
            up = _loss(p, x, r, y, 4.0)
            flat[i] = old - h
            down = _loss(p, x, r, y, 4.0)
            flat[i] = old
            numeric = (up - down) / (2 * h)
            assert abs(numeric - g[key].ravel()[i]) < 1e-5 * max(1.0, abs(numeric)), (key, i)


def test_training_step_keeps_single_precision():
    # A single double in a step would turn the rest of it into doubles, which take twice as long.
    rng = np.random.default_rng(4)
    p = {k: v.astype(np.float32) for k, v in nn.init_weights(num_regions=3, seed=5).items()}
    x, y = rng.standard_normal((16, 17), dtype=np.float32), np.tile(np.float32([0, 1]), 8)
    _, gradients, stats = nn.loss_and_grads(p, x, np.arange(16) % 3, y, 4.0, rng)
    assert {v.dtype for v in (*gradients.values(), *stats.values())} == {np.dtype(np.float32)}


def test_fixed_weights_follow_the_rule():
    p = nn.fixed_weights(num_regions=6)
    # w(l, j, k) = ((7j + 13k + jk + 5l) mod 17) - 8
    assert p["emb"][2, 3] == (((7 * 2 + 13 * 3 + 6 + 0) % 17) - 8) / 8
    assert p["W2"][5, 7] == (((35 + 91 + 35 + 10) % 17) - 8) / 32
    assert p["W1"].shape == (128, 21) and p["W3"].shape == (32, 64) and p["Wo"].shape == (1, 32)
    assert p["bo"][0] == -1.0


def test_folded_inference_equals_explicit_batch_norm():
    p = nn.fixed_weights(num_regions=6)
    rng = np.random.default_rng(1)
    x = rng.standard_normal((50, 17))
    r = rng.integers(0, 6, 50)
    h = np.concatenate([x, p["emb"][r]], axis=1)
    for n in nn.LAYERS:
        a = h @ p[f"W{n}"].T + p[f"b{n}"]
        h = np.maximum(p[f"g{n}"] * (a - p[f"rm{n}"]) / np.sqrt(p[f"rv{n}"] + 1e-5) + p[f"beta{n}"], 0)
    z = (h @ p["Wo"].T + p["bo"])[:, 0]
    assert np.allclose(nn.logits(p, x, r), z, rtol=1e-12, atol=1e-12)


def test_softplus_is_finite_for_large_logits():
    z = np.array([-1000.0, -40.0, 0.0, 40.0, 1000.0])
    out = nn.weighted_log_loss(z, np.array([1, 1, 0, 0, 0.0]), 5.0)
    assert np.all(np.isfinite(out))
    assert abs(out[0] - 5000.0) < 1e-9 and abs(out[4] - 1000.0) < 1e-9
