"""Accuracies of weak rules, estimated without labels.

Rules look at a document and vote good (1), bad (-1) or abstain (0). Documents are
bad for different reasons, and each reason is seen by a few overlapping rules, so
the hidden state is either "good" or one of as many faults as there are rules.
Expectation maximisation alternates between the probability of each state for
each pattern of votes, and how often each rule's votes are bad in each state. An
abstention says nothing.

The input is the count of each vote pattern over the whole corpus, at most
3 ** rules rows, whatever the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelModel:
    """``shares`` of the states, good first, and ``bad[state][rule]``: how often the rule's votes are bad there."""

    shares: tuple[float, ...]
    bad: tuple[tuple[float, ...], ...]

    def probability(self, votes: list[Column]) -> Column:
        """That a document with these votes is good."""
        states = []
        for share, bad in zip(self.shares, self.bad):
            terms = [F.when(vote < 0, p).when(vote > 0, 1 - p).otherwise(1.0) for vote, p in zip(votes, bad, strict=True)]
            states.append(reduce(lambda a, b: a * b, terms, F.lit(share)))
        return states[0] / reduce(lambda a, b: a + b, states)

    def good(self, votes: np.ndarray) -> np.ndarray:
        """The same for an array of votes, (documents, rules)."""
        return _states(votes, np.array(self.shares), np.array(self.bad))[:, 0]


def _states(votes: np.ndarray, shares: np.ndarray, bad: np.ndarray) -> np.ndarray:
    odds = np.log(shares) + (votes < 0) @ np.log(bad).T + (votes > 0) @ np.log(1 - bad).T
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def count_patterns(votes: DataFrame, rules: list[str]) -> list[tuple[tuple[int, ...], int]]:
    """How often each pattern of votes occurs, in a fixed order."""
    rows = votes.groupBy(*rules).count().collect()
    return sorted((tuple(int(r[x]) for x in rules), r["count"]) for r in rows)


def fit(patterns: list[tuple[tuple[int, ...], int]], rules: int, rounds: int = 200, trust: float = 0.02) -> LabelModel:
    """Estimate how often each rule's votes are bad in each state.

    The start, and a prior worth ``trust`` of the corpus, say that bad votes are
    rare on good documents and that each fault is seen by its own rule. With no
    patterns, the prior alone decides.
    """
    votes = np.array([p for p, _ in patterns], dtype=int).reshape(len(patterns), rules)
    counts = np.array([n for _, n in patterns], dtype=float)
    prior = np.full((rules + 1, rules), 0.1)
    prior[0] = 0.01
    prior[np.arange(1, rules + 1), np.arange(rules)] = 0.9
    first = np.array([0.9] + [0.1 / max(rules, 1)] * rules)
    shares, bad, strength = first, prior, trust * max(counts.sum(), 1.0)
    for _ in range(rounds):
        weight = _states(votes, shares, bad) * counts[:, None]
        before = shares
        bad = (weight.T @ (votes < 0) + strength * prior) / (weight.T @ (votes != 0) + strength)
        shares = (weight.sum(axis=0) + strength * first) / (counts.sum() + strength)
        if np.abs(shares - before).max() < 1e-9:
            break
    return LabelModel(tuple(shares.tolist()), tuple(tuple(row) for row in bad.tolist()))
