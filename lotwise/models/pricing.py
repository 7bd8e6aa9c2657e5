"""Predict a listing's sale probability and winning price from features available at listing time.

Both models are linear, so a fitted model consists of a column expression over an auction joined to its product,
and a table of category effects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import money, ratio
from lotwise.functions.timestamps import at
from lotwise.operators import catalog
from lotwise.operators.settlement import get_sold_auctions
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import skew_aware_join, top_n_per_group
from lotwise.plans.ordered import get_shuffle_partitions
from lotwise.settings import Settings
from lotwise.sources.scratch import IterationCheckpointer, materialize
from lotwise.sources.tables import Tables

# The weight of one example in the solver's objective, used to scale the regularization parameter.
_INFORMATION_PER_EXAMPLE = {"gaussian": 1.0, "binomial": 0.25}
# Newton steps on the category effects after each regression. A linear model needs only one.
_CATEGORY_EFFECT_STEPS = {"gaussian": 1, "binomial": 2}
_BACKFITTING_ITERATIONS = 2
# Prices up to this multiple of the list price are used unchanged; outliers are compressed logarithmically.
_MAX_TYPICAL_RATIO = 2.0


@dataclass(frozen=True)
class ListingScore:
    """A fitted scoring expression. Evaluating ``value`` requires the listing, product and category effect columns."""

    value: Column
    effects: DataFrame | None = None

    def with_effect(self, products: DataFrame) -> DataFrame:
        """Add each product's category effect, which is null for categories not seen in training."""
        if self.effects is None:
            return products
        keyed = products.withColumn("category_key", F.xxhash64("category"))
        return skew_aware_join(keyed, self.effects, "category_key", "left").drop(
            "category_key"
        )


@dataclass(frozen=True)
class ListingModel:
    """A linear model over ``features``, plus a per-category effect multiplied by ``category_scale``.

    Category cardinality is unbounded, so the effects are stored in a table. Backfitting alternates between a
    regression on the features and Newton steps for all categories at once. Every weight and effect has a unit prior,
    which regularizes rare categories and has less influence as the number of examples grows.
    """

    features: Sequence[Column]
    category_scale: Column
    family: str

    def fit(
        self, examples: DataFrame, label: Column, effect_col: str
    ) -> ListingScore | None:
        """Fit the model to ``label`` on auctions joined to their products, or return None if there are no examples.

        ``effect_col`` names the output column for the category effect.
        """
        training = materialize(
            examples.select(
                F.xxhash64("category").alias("category_key"),
                F.array(*self.features).alias("numbers"),
                self.category_scale.alias("scale"),
                label.cast("double").alias("label"),
            )
        )
        information = training.count() * _INFORMATION_PER_EXAMPLE[self.family]
        if not information:
            return None
        solver = GeneralizedLinearRegression(
            family=self.family, regParam=1 / information, offsetCol="offset", tol=1e-3
        )
        df = training.withColumn("effect", F.lit(0.0))
        offset = F.col("scale") * F.col("effect")
        checkpointer = IterationCheckpointer()
        for _ in range(_BACKFITTING_ITERATIONS):
            fitted = solver.fit(
                df.withColumns(
                    {"features": array_to_vector("numbers"), "offset": offset}
                )
            )
            weights = fitted.coefficients.toArray().tolist()
            score = sum(
                (weight * F.col("numbers")[i] for i, weight in enumerate(weights)),
                fitted.intercept,
            )
            for _ in range(_CATEGORY_EFFECT_STEPS[self.family]):
                effects = checkpointer.advance(self._newton_step(df, score + offset))
                df = skew_aware_join(training, effects, "category_key")
        score = fitted.intercept + self.category_scale * F.coalesce(
            effect_col, F.lit(0.0)
        )
        score = sum(
            (weight * feature for weight, feature in zip(weights, self.features)), score
        )
        return ListingScore(score, effects.withColumnRenamed("effect", effect_col))

    def _newton_step(self, df: DataFrame, score: Column) -> DataFrame:
        expected = _logistic(score) if self.family == "binomial" else score
        variance = expected * (1 - expected) if self.family == "binomial" else 1
        gradient = F.sum(F.col("scale") * (F.col("label") - expected)) - F.col("effect")
        curvature = F.sum(F.col("scale") ** 2 * variance) + 1
        steps = df.groupBy("category_key", "effect").agg(
            (gradient / curvature).alias("step")
        )
        return steps.select(
            "category_key", (F.col("effect") + F.col("step")).alias("effect")
        )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _transform_outliers(
    price_ratio: Column, transform: Callable[[Column], Column]
) -> Column:
    """Transform the part of a ratio outside the typical range. Unlike clipping, this keeps distinct ratios distinct."""
    clipped = F.least(F.greatest(price_ratio, F.lit(0.0)), F.lit(_MAX_TYPICAL_RATIO))
    return clipped + transform(price_ratio - clipped)


def _list_price_ratio(amount_col: str) -> Column:
    price_ratio = F.when(
        F.col("list_price") > 0, ratio(F.col(amount_col), F.col("list_price"))
    ).otherwise(1.0)
    return _transform_outliers(price_ratio, F.asinh)


def _log_duration_days() -> Column:
    days = (F.col("expire_date") - F.col("start_date")).cast("long") / timedelta(
        days=1
    ).total_seconds()
    return F.signum(days) * F.log2(1 + F.abs(days))


def build_sale_examples(auctions: DataFrame, product: DataFrame) -> DataFrame:
    """Return Closed auctions joined to their products, with a ``sold`` label."""
    closed = auctions.where(rules.has_status(codes.CLOSED)).withColumn(
        "sold", F.col("winner_bid").isNotNull()
    )
    return skew_aware_join(closed, product, "product_id")


def build_price_examples(
    auctions: DataFrame, bids: DataFrame, product: DataFrame
) -> DataFrame:
    """Return sold auctions joined to products with a positive list price, with a ``winning_price`` label."""
    return skew_aware_join(
        get_sold_auctions(auctions, bids),
        product.where(F.col("list_price") > 0),
        "product_id",
    )


@dataclass(frozen=True)
class SaleModel:
    """Sale probability model: a logistic regression on listing features, plus a per-product effect, ``appeal``.

    There are too many products to give each a regression weight. Instead, each product effect is estimated with one
    Newton step on the residuals of its past auctions, under the same unit prior.
    """

    log_odds: ListingScore
    appeals: DataFrame

    @classmethod
    def learn(cls, examples: DataFrame) -> SaleModel:
        """Train on the output of :func:`build_sale_examples`. With no examples, the model predicts 0.5."""
        percent_off = 100 * (1 - _list_price_ratio("initial_bid_price"))
        features = [
            percent_off,
            _log_duration_days(),
            (F.col("list_price") > 0).cast("double"),
        ]
        log_odds = ListingModel(features, F.lit(1.0), "binomial").fit(
            examples, F.col("sold"), "sale_effect"
        )
        log_odds = log_odds or ListingScore(F.lit(0.0))
        expected = F.col("expected")
        product_effect = F.sum(F.col("sold").cast("double") - expected) / (
            F.sum(expected * (1 - expected)) + 1
        )
        scored = log_odds.with_effect(examples).withColumn(
            "expected", _logistic(log_odds.value)
        )
        return cls(
            log_odds, scored.groupBy("product_id").agg(product_effect.alias("appeal"))
        )

    def with_appeal(self, products: DataFrame) -> DataFrame:
        """Add each product's category effect and ``appeal``. The latter is null for products with no past auction."""
        return self.log_odds.with_effect(products).join(
            self.appeals, "product_id", "left"
        )

    def probability(self) -> Column:
        """Return the sale probability. Requires the listing and product columns, and those from :meth:`with_appeal`."""
        return _logistic(self.log_odds.value + F.coalesce("appeal", F.lit(0.0)))


def fit_winning_price(examples: DataFrame) -> ListingScore:
    """Fit a model of the winning price, given a sale, on the output of :func:`build_price_examples`.

    Falls back to the opening price if there are no examples. Bids rise from the opening price towards the list
    price, so the model learns how much of that discount is recovered. The constant factors only weaken the prior
    on the discount weights.
    """
    opening_ratio = _list_price_ratio("initial_bid_price")
    discount = 1 - opening_ratio
    features = [
        100 * discount,
        100 * discount * _log_duration_days(),
        _log_duration_days(),
    ]
    model = ListingModel(features, 3 * discount, "gaussian")
    increase = model.fit(
        examples, _list_price_ratio("winning_price") - opening_ratio, "price_effect"
    )
    if increase is None:
        return ListingScore(F.col("initial_bid_price").cast("double"))
    price_ratio = _transform_outliers(
        opening_ratio + F.greatest(increase.value, F.lit(0.0)), F.sinh
    )
    return ListingScore(price_ratio * F.col("list_price"), increase.effects)


def predict_auction_sale(
    auctions: DataFrame, product: DataFrame, learn_before: datetime
) -> DataFrame:
    """Train on Closed auctions that started before ``learn_before`` and predict the sale probability of later ones."""
    is_training = F.col("start_date") < at(learn_before)
    model = SaleModel.learn(build_sale_examples(auctions.where(is_training), product))
    holdout = build_sale_examples(
        auctions.where(~is_training), model.with_appeal(product)
    )
    return holdout.select(
        "auction_id", "sold", model.probability().alias("sale_probability")
    )


def predict_winning_price(
    auctions: DataFrame, bids: DataFrame, product: DataFrame, learn_before: datetime
) -> DataFrame:
    """Train on sold auctions that started before ``learn_before`` and predict the winning price of later ones."""
    examples = build_price_examples(auctions, bids, product)
    is_training = F.col("start_date") < at(learn_before)
    price_model = fit_winning_price(examples.where(is_training))
    holdout = price_model.with_effect(examples.where(~is_training))
    return holdout.select(
        "auction_id", "winning_price", price_model.value.alias("predicted_price")
    )


def recommend_opening_prices(options: DataFrame) -> DataFrame:
    """Return each product's option from :func:`score_listing_options` with the highest expected margin.

    Ties are broken by lower price, then by shorter duration.
    """
    sort_order = [F.desc("expected_margin"), "opening_price", "duration_days"]
    return top_n_per_group(options, ["product_id"], sort_order, 1).drop("rank")


def score_listing_options(
    auctions: DataFrame,
    bids: DataFrame,
    tables: Tables,
    settings: Settings,
    price_steps: int = 10,
    durations: Sequence[int] = (1, 3, 5, 7, 10, 13),
) -> DataFrame:
    """Compute the expected margin of every opening price and duration for each eligible product.

    Evaluates a grid of evenly spaced prices from the floor to the cap and the ``durations``, in days, that fit the
    campaign. The expected margin is ``sale_probability * (expected_price - standard_cost)``.
    """
    sale_model, price_model = run_concurrently(
        tables.spark,
        lambda: SaleModel.learn(build_sale_examples(auctions, tables.product)),
        lambda: fit_winning_price(build_price_examples(auctions, bids, tables.product)),
    )
    eligible = catalog.with_price_bounds(
        catalog.get_eligible_products(tables.product, tables.inventory), settings
    )
    # Repartition before exploding products into options, so the options are never shuffled.
    products = sale_model.with_appeal(price_model.with_effect(eligible))
    products = products.repartition(get_shuffle_partitions(tables.spark), "product_id")

    # Bids must be between the opening price and the cap, so a listing that opens above the cap cannot sell.
    price = F.least(F.greatest(price_model.value, "initial_bid_price"), "cap_price")
    probability = F.when(
        F.col("initial_bid_price") <= F.col("cap_price"), sale_model.probability()
    ).otherwise(0.0)
    margin = F.col("sale_probability") * (
        F.col("expected_price") - F.col("standard_cost")
    )
    return (
        _build_candidate_listings(products, settings, price_steps, durations)
        .withColumns({"sale_probability": probability, "expected_price": price})
        .select(
            "product_id",
            F.col("initial_bid_price").alias("opening_price"),
            "duration_days",
            "sale_probability",
            "expected_price",
            margin.alias("expected_margin"),
        )
    )


def _build_candidate_listings(
    products: DataFrame, settings: Settings, price_steps: int, durations: Sequence[int]
) -> DataFrame:
    """Generate one candidate listing per product, opening price and duration, beginning at the campaign start."""
    campaign_days = (settings.campaign_end - settings.campaign_start).days
    candidate_durations = [days for days in durations if days <= campaign_days] or [
        min(durations)
    ]
    floor = F.col("floor_price")
    start = at(settings.campaign_start)
    opening_price = money(
        floor
        + F.greatest(F.col("cap_price") - floor, F.lit(0)) * F.col("step") / price_steps
    )
    return (
        products.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(price_steps))))
        .withColumn("initial_bid_price", opening_price)
        .withColumn("duration_days", F.explode(F.lit(candidate_durations)))
        .withColumns(
            {
                "start_date": start,
                "expire_date": start + F.make_dt_interval("duration_days"),
            }
        )
    )
