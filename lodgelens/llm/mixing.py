"""Corpus resampling to target domain weights, for documents with soft domain membership.

A document with ``n`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected
``r n p`` tokens to the domains. Rates are fitted by least squares between these totals and the
targets, subject to ``0 <= r <= max_rate``, using accelerated projected gradient descent from a
uniform initial rate.

The rates stay in a DataFrame column. Each step runs one aggregation and collects only one value per
domain to the driver. State is checkpointed to the shared directory every few steps.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.domains import DomainClassifier
from lodgelens.llm.probability import vector_sum
from lodgelens.llm.rows import ROW_KEY_COLUMNS, uniform, unwrap_doc, wrap_and_join
from lodgelens.runtime.scratch import materialize, release

_CHECKPOINT_INTERVAL = 8

# A domain misses its target if the error exceeds both this fraction of the target and one token.
_TARGET_TOLERANCE = 0.01

# A domain with less than this fraction of its token allocation is treated as absent.
_NEGLIGIBLE_FRACTION = 0.01

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Sampling rates for ``docs``, with the target and expected token totals per domain."""

    docs: DataFrame
    domains: tuple[str, ...]
    target_tokens: tuple[float, ...]
    expected_tokens: tuple[float, ...]
    _rates: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        budget: float | None = 1.0,
        max_rate: float = 4.0,
        tolerance: float = 1e-4,
        max_steps: int = 200,
    ) -> Self:
        """Fit rates that allocate ``budget`` times the corpus's tokens to domains by ``weights``.

        Domains missing from ``weights`` keep their current share, and the listed ones split the
        rest. Domains unknown to the classifier are ignored. The fit converges when a step changes
        the totals by less than ``tolerance`` relative to their targets. If ``max_rate`` makes the
        targets infeasible, the closest feasible totals are used and the ``misses`` are logged.

        If ``budget`` is None, it is set to what the scarcest domain can supply without upsampling:
        the minimum ratio of available to target tokens, capped at one. Posteriors assign a few
        tokens even to an absent domain, so a domain with under 1% of its allocation is reported as
        a miss and does not constrain the budget.

        Null or empty text has no tokens. Duplicate rows are all counted and share one rate.
        """
        is_positive = max_rate > 0 and (budget is None or budget > 0)
        if not is_positive or any(weight < 0 for weight in weights.values()):
            raise ValueError(
                "budget and max_rate must be positive, and no weight negative"
            )
        memberships = materialize(classifier.classify(docs))
        available_tokens = _totals(memberships, len(classifier.domains), F.lit(1.0))
        weighted_domains = {
            d: tokens
            for d, tokens in zip(classifier.domains, available_tokens)
            if d in weights
        }
        tokens_per_weight = sum(weighted_domains.values()) / (
            sum(weights[d] for d in weighted_domains) or 1.0
        )
        allocations = [
            weights[d] * tokens_per_weight if d in weighted_domains else tokens
            for d, tokens in zip(classifier.domains, available_tokens)
        ]
        if auto_budget := budget is None:
            ratios = [
                n / alloc
                for n, alloc in zip(available_tokens, allocations)
                if n >= _NEGLIGIBLE_FRACTION * alloc > 0
            ]
            budget = min(max_rate, 1.0) * min([1.0, *ratios])
            _log.info("the scarcest domain allows a budget of %.3f", budget)
        targets = [budget * tokens for tokens in allocations]
        # Upsampling an absent domain's residual tokens would push other domains off their targets.
        fit_targets = (
            list(map(min, targets, available_tokens)) if auto_budget else targets
        )
        rates, totals = _fit_sampling_rates(
            memberships,
            available_tokens,
            fit_targets,
            min(budget, max_rate),
            max_rate,
            tolerance,
            max_steps,
        )
        mixture = cls(docs, classifier.domains, tuple(targets), tuple(totals), rates)
        for domain, (expected, target) in mixture.misses.items():
            _log.warning(
                "%s misses its target: %.0f tokens expected of %.0f",
                domain,
                expected,
                target,
            )
        return mixture

    @property
    def misses(self) -> dict[str, tuple[float, float]]:
        """The expected and target token counts of each domain that misses its target."""
        totals = zip(self.domains, self.expected_tokens, self.target_tokens)
        return {
            domain: (expected, target)
            for domain, expected, target in totals
            if abs(expected - target) > max(_TARGET_TOLERANCE * target, 1)
        }

    def plan(self, seed: int = 0) -> DataFrame:
        """Add ``n_tokens``, ``posteriors``, ``rate`` and sampled ``copies`` to each document.

        Other columns are preserved unless they have one of these names.
        """
        domain_names = F.array(*map(F.lit, self.domains))
        return unwrap_doc(
            wrap_and_join(self.docs, self._rates),
            n_tokens=F.col("n_tokens"),
            posteriors=F.map_from_arrays(domain_names, "posteriors"),
            rate=F.col("rate"),
            copies=_sample_copy_count(seed),
        )

    def sample(self, seed: int = 0) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, unchanged, once per sampled copy."""
        copy_counts = self._rates.select(
            *ROW_KEY_COLUMNS, _sample_copy_count(seed).alias("copies")
        )
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        return (
            wrap_and_join(self.docs, copy_counts).select("doc", repeats).select("doc.*")
        )


def _sample_copy_count(seed: int) -> Column:
    """Round the rate stochastically, so the expected copy count equals the rate."""
    return F.floor(F.col("rate") + uniform(F.lit(seed), *ROW_KEY_COLUMNS)).cast("int")


def _totals(state: DataFrame, n_domains: int, rate: Column) -> list[float]:
    """Return the expected token count per domain at the given sampling rates."""
    tokens = rate * F.col("n_rows") * F.col("n_tokens")
    sums = state.agg(vector_sum(F.col("posteriors"), n_domains, tokens)).first()[0]
    return [value or 0.0 for value in sums]


def _fit_sampling_rates(
    memberships: DataFrame,
    available_tokens: Sequence[float],
    targets: Sequence[float],
    initial_rate: float,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Return the memberships with their fitted ``rate``, and the resulting token totals.

    Each domain's squared error is divided by its available tokens, and the distance between rates
    is token-weighted. The gradient's Lipschitz constant is then one, so no line search is needed.
    """
    checkpoint = memberships
    state = checkpoint.withColumns(
        {"rate": F.lit(float(initial_rate)), "previous": F.lit(float(initial_rate))}
    )
    totals = prev_totals = [initial_rate * tokens for tokens in available_tokens]
    steps_since_restart = 0
    for step in range(1, max_steps + 1):
        # Totals are linear in the rates, so the look-ahead totals need no extra pass over the data.
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = [
            curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)
        ]
        residuals = [
            (target - total) / (n or 1.0)
            for target, total, n in zip(targets, lookahead, available_tokens)
        ]
        updated_rate = reduce(
            add,
            (F.col("posteriors")[i] * residual for i, residual in enumerate(residuals)),
            F.col("rate") * (1 + momentum) - F.col("previous") * momentum,
        )
        projected_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
        )
        state = state.withColumns({"rate": projected_rate, "previous": F.col("rate")})
        if step % _CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
            release(checkpoint)
            checkpoint = state

        prev_totals, totals = totals, _totals(
            state, len(available_tokens), F.col("rate")
        )
        error_increased = _weighted_squared_error(
            totals, targets, available_tokens
        ) > _weighted_squared_error(prev_totals, targets, available_tokens)
        steps_since_restart = 0 if error_increased else steps_since_restart + 1
        changes = zip(totals, prev_totals, targets, available_tokens)
        if all(
            abs(curr - prev) <= tolerance * (target or n)
            for curr, prev, target, n in changes
        ):
            break
    rates = materialize(state.drop("previous"))
    release(checkpoint)
    return rates, totals


def _weighted_squared_error(
    totals: Sequence[float], targets: Sequence[float], available_tokens: Sequence[float]
) -> float:
    return sum(
        (total - target) ** 2 / n
        for total, target, n in zip(totals, targets, available_tokens)
        if n
    )
