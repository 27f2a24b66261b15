"""FTRL-proximal optimiser with per-coordinate rates, L1 sparsity and L2 shrinkage."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Weights of a linear model with one column per class, learnt one example at a time.

    A coordinate keeps weight zero until its gradients outweigh ``l1``; each
    coordinate's rate falls with its own squared gradients.
    """

    def __init__(self, features: int, classes: int = 1, alpha: float = 0.1, beta: float = 1.0,
                 l1: float = 1.0, l2: float = 0.0):
        self.z = np.zeros((features, classes))
        self.n = np.zeros((features, classes))
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, error) -> None:
        """Take one step: ``error(scores)`` is the loss gradient for the example's class scores.

        ``at`` holds each of the example's features once.
        """
        w = self.weights(at)
        gradient = values[:, None] * error(values @ w)
        n = self.n[at]
        grown = n + gradient ** 2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[at] = grown
