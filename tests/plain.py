"""Pure-Python reference model for item-based prediction, using exact fractions to validate the Spark jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from statistics import mean

from kinrate.models.weighting import Weighting


class ReferenceItemModel:
    """Fitted on usable rows of user, business and stars, oldest first."""

    def __init__(
        self, ratings: Iterable[tuple], weighting: Weighting = Weighting.CORRELATION
    ) -> None:
        self.weighting = weighting
        self.raters = defaultdict(dict)
        self.histories = defaultdict(dict)
        stars_by_business = defaultdict(list)
        stars_by_user = defaultdict(list)
        for user, business, stars in ratings:
            self.raters[business][user] = self.histories[user][business] = (
                exact_stars
            ) = Fraction(str(stars))
            stars_by_business[business].append(exact_stars)
            stars_by_user[user].append(exact_stars)
        self.means = {
            business: mean(stars) for business, stars in stars_by_business.items()
        }
        self.user_means = {user: mean(stars) for user, stars in stars_by_user.items()}

    def common_raters(self, business: str, neighbor: str) -> list[str]:
        co_raters = self.raters[business].keys() & self.raters[neighbor].keys()
        return [
            user
            for user in co_raters
            if self.weighting is not Weighting.ONE_STAR
            or self.raters[neighbor][user] == 1
        ]

    def weight(self, business: str, neighbor: str) -> float:
        co_raters = self.common_raters(business, neighbor)
        means = (self.means[business], self.means[neighbor])
        if self.weighting is Weighting.JACCARD:
            return len(co_raters) / len(
                self.raters[business].keys() | self.raters[neighbor].keys()
            )
        if not co_raters:
            return float(min(means) / max(means))
        x, y = (
            [self.raters[item][user] - self.means[item] for user in co_raters]
            for item in (business, neighbor)
        )
        squared_norm_product = math.sumprod(x, x) * math.sumprod(y, y)
        return (
            float(math.sumprod(x, y)) / math.sqrt(squared_norm_product)
            if squared_norm_product
            else 1.0
        )

    def weights(self) -> list[tuple]:
        """Return both IDs, the common rater count and the weight for each business pair that shares a rater."""
        pairs = {
            pair
            for history in self.histories.values()
            for pair in combinations(sorted(history), 2)
        }
        return [
            (*pair, len(self.common_raters(*pair)), self.weight(*pair))
            for pair in pairs
        ]

    def answer(
        self, user: str, business: str, top_k: int | None = None
    ) -> tuple[int, float | None]:
        """Return the number of neighbors used and the predicted rating."""
        history = self.histories[user] if business in self.means else {}
        weights = {neighbor: self.weight(business, neighbor) for neighbor in history}
        candidates = (neighbor for neighbor in history if weights[neighbor] > 0)
        neighbors = sorted(
            candidates, key=lambda neighbor: (-round(weights[neighbor], 9), neighbor)
        )[:top_k]
        if neighbors:
            return len(neighbors), sum(
                weights[n] * history[n] for n in neighbors
            ) / sum(weights[n] for n in neighbors)
        fallback = self.means.get(business, self.user_means.get(user))
        return 0, None if fallback is None else float(fallback)
