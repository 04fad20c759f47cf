"""Estimate the accuracies of voting rules without ground-truth labels (Dawid and Skene, 1979)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
# Spark aggregates the input to one count per vote pattern, so at most 3 ** MAX_RULES are collected.
MAX_RULES = 11

# Estimates are smoothed towards a prior, with pseudo-counts worth a small share of the votes:
# a rule rarely rejects a good text, but detects only some of the many kinds of bad text.
_PRIOR_ACCURACY = {GOOD: 0.95, BAD: 0.3}
_PRIOR_SHARE = 0.005
# Rules are correlated, so agreement inflates their accuracy. Cap it so no rule can act as a veto.
_MAX_ACCURACY = 0.995
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good texts and on bad texts, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return a vote's log-likelihood ratio; 0 for abstentions or rules no better than chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model: the prior probability of a good text, and rule accuracies by name."""

    good_share: float
    accuracies: Mapping[str, RuleAccuracy]

    @classmethod
    def fit(cls, votes: DataFrame) -> Self:
        """Run expectation-maximisation on all rows of ``votes``, which has one column per rule.

        Null votes count as abstentions. A text is initialised as bad if at least two rules vote bad.
        """
        rules = votes.columns
        if len(rules) > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules can vote")
        pattern = F.array(*(F.coalesce(votes[rule], F.lit(ABSTAIN)) for rule in rules))
        pattern_counts = sorted(map(tuple, votes.groupBy(pattern).count().collect()))
        posteriors = [
            max(1 - pattern.count(BAD) / 2, 0) for pattern, _ in pattern_counts
        ]
        for _ in range(_MAX_ITERATIONS):
            model, prev_posteriors = (
                cls._maximise(rules, pattern_counts, posteriors),
                posteriors,
            )
            posteriors = [model.probability(pattern) for pattern, _ in pattern_counts]
            if math.dist(prev_posteriors, posteriors) < _TOLERANCE:
                break
        return model

    @classmethod
    def _maximise(
        cls,
        rules: Sequence[str],
        pattern_counts: Sequence[tuple[list[int], int]],
        posteriors: list[float],
    ) -> Self:
        expected_counts = [
            (pattern, {GOOD: count * p_good, BAD: count * (1 - p_good)})
            for (pattern, count), p_good in zip(pattern_counts, posteriors, strict=True)
        ]

        def estimate_accuracy(rule_index: int, label: int) -> float:
            n_correct = sum(
                counts[label]
                for pattern, counts in expected_counts
                if pattern[rule_index] == label
            )
            n_votes = sum(
                counts[label]
                for pattern, counts in expected_counts
                if pattern[rule_index] != ABSTAIN
            )
            pseudo_count = 2 + _PRIOR_SHARE * n_votes
            estimate = (n_correct + pseudo_count * _PRIOR_ACCURACY[label]) / (
                n_votes + pseudo_count
            )
            return min(estimate, _MAX_ACCURACY)

        n_good = sum(counts[GOOD] for _, counts in expected_counts)
        n_total = sum(count for _, count in pattern_counts)
        accuracies = (
            RuleAccuracy(estimate_accuracy(i, GOOD), estimate_accuracy(i, BAD))
            for i in range(len(rules))
        )
        return cls(
            (n_good + 1) / (n_total + 2), dict(zip(rules, accuracies, strict=True))
        )

    @property
    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, pattern: Sequence[int]) -> float:
        """Return the posterior probability that a text is good, given one vote per rule."""
        log_likelihood_ratio = sum(
            map(RuleAccuracy.evidence, self.accuracies.values(), pattern)
        )
        return 1 / (1 + math.exp(-self._prior_odds - log_likelihood_ratio))

    def posterior(self, votes: Column) -> Column:
        """Compute `probability` for a struct column with one field per rule."""
        log_odds = F.lit(self._prior_odds)
        for rule, accuracy in self.accuracies.items():
            when_good = F.when(votes[rule] == GOOD, accuracy.evidence(GOOD))
            log_odds += when_good.when(
                votes[rule] == BAD, accuracy.evidence(BAD)
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))
