"""The label model and held-out accuracy of toxicity scores."""

import numpy as np

from agebook.llm import toxicity


def test_label_model_outvotes_wrong_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(3000) < 0.3
    votes = np.stack([np.where(truth, rng.random(3000) < 0.7, rng.random(3000) < 0.02) for _ in range(6)], axis=1).astype(np.float32)
    votes = np.hstack([votes, votes[:, :1]])  # a voter that repeats another
    given = np.where(rng.random(3000) < 0.1, ~truth, truth).astype(float)
    found = toxicity.label_posteriors(votes, given)
    assert ((found > 0.5) == truth).mean() > 0.97 > (given == truth).mean()
