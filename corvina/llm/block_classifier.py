"""A text classifier for the blocks of web pages, trained on blocks whose elements tell what they are for.

Menus, footers, articles and the like declare themselves by tag or class.  Such
blocks serve as labels for how content and boilerplate are written, which then
helps to judge the blocks that declare nothing.
"""

from __future__ import annotations

import numpy as np

#: Weights before any training; the log-odds that a block is content are their product with its features.
PRIOR = {"bias": -1.0, "words": 0.1, "sentence": 0.5, "heading": 0.7, "links": -3.0}
#: Words beyond this many tell nothing more.
MOST_WORDS = 30


def features(text: str, linked: int, heading: bool) -> tuple[int, int, bool, bool, float]:
    """The features of a block in the order of PRIOR, few enough values to be counted.

    ``linked`` of its characters are links.
    """
    words = min(MOST_WORDS, text.count(" ") + 1)
    return 1, words, text[-1] in ".!?…\"'”", heading, round(min(1.0, linked / len(text)), 1)


def fit(rows: np.ndarray, content: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression weights for feature ``rows`` that occur ``counts`` times each.

    A normal distribution around PRIOR keeps them finite when the classes
    separate, and close to PRIOR when there are few blocks or only one class.
    """
    prior = np.array(list(PRIOR.values()))

    def loss(w: np.ndarray) -> float:
        odds = rows @ w
        return counts @ (np.logaddexp(0, odds) - content * odds) + (w - prior) @ (w - prior) / 2

    w = prior
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(rows @ w)))
        slope = rows.T @ (counts * (p - content)) + w - prior
        step = np.linalg.solve((rows.T * (counts * p * (1 - p))) @ rows + np.eye(len(w)), slope)
        while np.abs(step).max() > 1e-9 and loss(w - step) > loss(w):
            step = step / 2
        w = w - step
        if np.abs(step).max() <= 1e-9:
            break
    return tuple(w.tolist())
