"""Predictive scores: which order lines are likely to be returned, which customers are likely to order again.

Both are logistic regressions in Spark MLlib, trained on the past and checked on a later period: rows are split by
order date, never at random, so the held-out score measures how the model does on orders it could not have seen.
Features are built with DataFrame joins and aggregates; training and scoring are distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.exprs import norm_text
from basketlens.operators.spreading import spread
from basketlens.session import written

# Share of the order-date range used for training; later orders are held out.
TRAIN_SHARE = 0.8
# Best-sellers hold a large share of all order lines; each product's lines are joined in so many pieces.
PRODUCT_PIECES = 32
# Days after the cut-off within which a customer's next order counts as a repeat purchase.
REPEAT_HORIZON_DAYS = 90


def _date_cut(orders: DataFrame, share: float) -> dt.date | None:
    lo, hi = orders.agg(F.min("order_date"), F.max("order_date")).first()
    if lo is None:
        return None
    return lo + dt.timedelta(days=int((hi - lo).days * share))


def _fit(train: DataFrame, numeric: list[str], categorical: list[str], label: str):
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[c + "_idx" for c in categorical], outputCols=[c + "_vec" for c in categorical],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [c + "_vec" for c in categorical], outputCol="_raw",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=30, regParam=0.01)
    # The feature table is read once per pipeline stage; keep it across the fit, in parts that don't grow with the table.
    train = spread(train).persist()
    try:
        return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr]).fit(train)
    finally:
        train.unpersist()


def held_out_auc(scored: DataFrame, score: str = "return_risk", label: str = "returned") -> float | None:
    """Area under the ROC curve on the held-out rows (None when they hold only one class)."""
    test = scored.where((F.col("held_out") == 1) & F.col(score).isNotNull()).select(
        F.col(score).alias("_score"), F.col(label).cast("double").alias("_label"))
    if test.select("_label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label").evaluate(test)


# --- return risk ----------------------------------------------------------------------------------------------

_LINE_NUMERIC = ["quantity_f", "unit_price_f", "discount_share", "line_total_f", "margin_share", "order_total_f",
                 "lines_in_order"]
_LINE_CATEGORICAL = ["category_key", "channel_key"]


def line_features(order_items: DataFrame, products: DataFrame, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order line: price, discount and margin features, category and channel, order date, returned flag."""
    one_order = orders.groupBy("order_id").agg(
        F.any_value("order_date").alias("order_date"), F.any_value("channel_id").alias("channel_id"),
        F.any_value("order_total_gbp").alias("order_total_gbp"),
    )
    lines_per_order = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_in_order"))
    returned = returns.where(F.col("order_item_id").isNotNull()).select("order_item_id").distinct().withColumn(
        "returned", F.lit(1.0))
    pieces = F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_PIECES - 1))).alias("_piece")
    j = (
        order_items.withColumn("_piece", F.pmod(F.hash("order_item_id", "order_id"), F.lit(PRODUCT_PIECES)))
        .join(products.select("product_id", "category_id", "cost_gbp", pieces), ["product_id", "_piece"], "left")
        .join(one_order, "order_id", "left")
        .join(lines_per_order, "order_id", "left")
        .join(returned, "order_item_id", "left")
    )
    gross = (F.col("quantity") * F.col("unit_price_gbp")).cast("double")
    return j.select(
        "order_item_id", "order_id", "order_date",
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity_f"),
        F.coalesce(F.col("unit_price_gbp").cast("double"), F.lit(0.0)).alias("unit_price_f"),
        F.coalesce(F.col("discount_gbp").cast("double") / F.when(gross > 0, gross), F.lit(0.0)).alias("discount_share"),
        F.coalesce(F.col("line_total_gbp").cast("double"), F.lit(0.0)).alias("line_total_f"),
        F.coalesce(1 - F.col("cost_gbp").cast("double") / F.when(F.col("unit_price_gbp") > 0,
                                                                F.col("unit_price_gbp").cast("double")),
                   F.lit(0.0)).alias("margin_share"),
        F.coalesce(F.col("order_total_gbp").cast("double"), F.lit(0.0)).alias("order_total_f"),
        F.coalesce(F.col("lines_in_order").cast("double"), F.lit(0.0)).alias("lines_in_order"),
        F.coalesce(F.col("category_id").cast("string"), F.lit("none")).alias("category_key"),
        F.coalesce(F.col("channel_id").cast("string"), F.lit("none")).alias("channel_key"),
        F.coalesce(F.col("returned"), F.lit(0.0)).alias("returned"),
    )


def return_risk_model(order_items: DataFrame, products: DataFrame, orders: DataFrame, returns: DataFrame,
                      train_share: float = TRAIN_SHARE) -> DataFrame:
    """Every order line with its return risk (probability), returned flag and whether it was held out.

    Lines of orders dated in the first `train_share` of the date range train the model; later lines, and lines
    without an order date, are held out and scored.
    """
    feats = line_features(order_items, products, orders, returns)
    cut = _date_cut(orders, train_share)
    split = F.when(F.col("order_date") <= F.lit(cut), "train").otherwise("holdout") if cut else F.lit("holdout")
    feats = written(feats.withColumn("_split", split), "line-features")
    train = feats.where(F.col("_split") == "train")
    if cut is None or train.select("returned").distinct().count() < 2:
        return feats.select("order_item_id", F.lit(None).cast("double").alias("return_risk"),
                            F.col("returned").cast("int"), (F.col("_split") == "holdout").cast("int").alias("held_out"))
    model = _fit(train, _LINE_NUMERIC, _LINE_CATEGORICAL, "returned")
    scored = model.transform(feats)
    return scored.select(
        "order_item_id",
        vector_to_array("probability")[1].alias("return_risk"),
        F.col("returned").cast("int").alias("returned"),
        (F.col("_split") == "holdout").cast("int").alias("held_out"),
    )


_CHECKOUT_NUMERIC = ["variants_in_basket", "seconds_on_page", "size_guide_opened"]


def _scores(train: DataFrame, rows: DataFrame, numeric: list[str], categorical: list[str], label: str) -> tuple[DataFrame, Column]:
    """`rows` ready for scoring and their probability of label 1; a constant where the training labels are all alike."""
    low, high = train.agg(F.min(label), F.max(label)).first()
    if low == high:
        return rows, F.lit(float(low or 0))
    return _fit(train, numeric, categorical, label).transform(rows), vector_to_array("probability")[1]


def return_risk_by_date(order_items: DataFrame, products: DataFrame, orders: DataFrame, returns: DataFrame,
                        checkout: DataFrame, cut: dt.date) -> DataFrame:
    """Every order line's return risk as known at its checkout, learned from orders and returns dated before `cut`.

    `checkout` tells how the buyer hesitated (variants in the basket, time on the page, size guide). Lines of orders
    from `cut` on are the holdout that proves the scores; lines without an order date belong to neither part.
    """
    early = returns.where(F.col("return_date") < F.lit(cut))
    context = checkout.select(
        "order_item_id", norm_text("device").alias("device"), "size_guide_opened", "variants_in_basket",
        F.log1p(F.greatest(F.col("seconds_on_page"), F.lit(0)).cast("double")).alias("seconds_on_page"))
    lines = line_features(order_items, products, orders, early).join(context, "order_item_id", "left")
    known = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in _CHECKOUT_NUMERIC}
    missing = {f"no_{c}": F.col(c).isNull().cast("double") for c in _CHECKOUT_NUMERIC}
    lines = written(lines.withColumns(missing).withColumns(known).withColumns({
        "device": F.coalesce("device", F.lit("none")),
        "split": F.when(F.col("order_date") < F.lit(cut), "train").when(F.col("order_date") >= F.lit(cut), "holdout"),
    }), "line-features")
    scored, risk = _scores(lines.where("split = 'train'"), lines, [*_LINE_NUMERIC, *known, *missing], [*_LINE_CATEGORICAL, "device"], "returned")
    ever = returns.select("order_item_id").dropna().distinct().withColumn("ever", F.lit(1))
    return scored.select("order_item_id", "split", risk.alias("return_risk")).join(ever, "order_item_id", "left").select(
        "order_item_id", "split", F.coalesce("ever", F.lit(0)).alias("returned"), "return_risk")


# --- repeat purchase propensity -------------------------------------------------------------------------------

_CUSTOMER_NUMERIC = ["orders_before", "spend_before", "days_since_last", "days_since_first", "returns_before",
                     "reviews_before", "avg_rating_before", "tenure_days"]
_CUSTOMER_CATEGORICAL = ["customer_type_key"]


def customer_features(customers: DataFrame, orders: DataFrame, returns: DataFrame, reviews: DataFrame,
                      cut: dt.date, horizon_days: int = REPEAT_HORIZON_DAYS) -> DataFrame:
    """Per customer, history up to `cut` and whether they order within `horizon_days` after it.

    Nothing dated after `cut` counts as history: orders, returns and reviews are filtered by their own dates.
    """
    one_order = orders.where(F.col("customer_id").isNotNull()).groupBy("order_id").agg(
        F.any_value("customer_id").alias("customer_id"), F.any_value("order_date").alias("order_date"),
        F.any_value("order_total_gbp").alias("order_total_gbp"))
    before = one_order.where(F.col("order_date") <= F.lit(cut))
    after = one_order.where((F.col("order_date") > F.lit(cut))
                            & (F.col("order_date") <= F.date_add(F.lit(cut), horizon_days)))
    hist = before.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_before"),
        F.sum("order_total_gbp").cast("double").alias("spend_before"),
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"))
    future = after.select("customer_id").distinct().withColumn("ordered_again", F.lit(1.0))
    ret = returns.where(F.col("return_date") <= F.lit(cut)).join(before.select("order_id", "customer_id"), "order_id", "inner").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("returns_before"))
    rev = reviews.where(F.col("review_date") <= F.lit(cut)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews_before"), F.avg("rating").alias("avg_rating_before"))
    j = (
        customers.select("customer_id", "signup_date", "customer_type")
        .join(hist, "customer_id", "left").join(future, "customer_id", "left")
        .join(ret, "customer_id", "left").join(rev, "customer_id", "left")
    )
    cut_lit = F.lit(cut)
    return j.select(
        "customer_id",
        F.coalesce(F.col("orders_before").cast("double"), F.lit(0.0)).alias("orders_before"),
        F.coalesce(F.col("spend_before"), F.lit(0.0)).alias("spend_before"),
        F.coalesce(F.datediff(cut_lit, F.col("_last")).cast("double"), F.lit(9999.0)).alias("days_since_last"),
        F.coalesce(F.datediff(cut_lit, F.col("_first")).cast("double"), F.lit(0.0)).alias("days_since_first"),
        F.coalesce(F.col("returns_before").cast("double"), F.lit(0.0)).alias("returns_before"),
        F.coalesce(F.col("reviews_before").cast("double"), F.lit(0.0)).alias("reviews_before"),
        F.coalesce(F.col("avg_rating_before"), F.lit(0.0)).alias("avg_rating_before"),
        F.coalesce(F.datediff(cut_lit, F.col("signup_date")).cast("double"), F.lit(0.0)).alias("tenure_days"),
        F.coalesce(norm_text("customer_type"), F.lit("none")).alias("customer_type_key"),
        F.coalesce(F.col("ordered_again"), F.lit(0.0)).alias("ordered_again"),
    )


def repeat_purchase_propensity(customers: DataFrame, orders: DataFrame, returns: DataFrame, reviews: DataFrame,
                               horizon_days: int = REPEAT_HORIZON_DAYS) -> DataFrame:
    """Every customer's probability of ordering within the horizon after the latest order date.

    Trained on history up to (latest date - 2 horizons) with outcomes in the following horizon; checked on
    history up to (latest - 1 horizon) with outcomes in the last horizon; then every customer is scored on the
    full history. Returns customer_id, propensity, and the held-out check's label and split for evaluation.
    """
    last = orders.agg(F.max("order_date")).first()[0]
    if last is None:
        return customers.select("customer_id", F.lit(None).cast("double").alias("propensity"))
    step = dt.timedelta(days=horizon_days)

    def known_at(cut: dt.date) -> DataFrame:
        there = customers.where(F.col("signup_date").isNull() | (F.col("signup_date") <= F.lit(cut)))
        return customer_features(there, orders, returns, reviews, cut, horizon_days)

    train, check = written(known_at(last - 2 * step), "customer-features"), known_at(last - step)
    if train.select("ordered_again").distinct().count() < 2:
        return customers.select("customer_id", F.lit(None).cast("double").alias("propensity"))
    model = _fit(train, _CUSTOMER_NUMERIC, _CUSTOMER_CATEGORICAL, "ordered_again")
    now = customer_features(customers, orders, returns, reviews, last, horizon_days)
    scored_now = model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("propensity"))
    checked = model.transform(check).select(
        "customer_id", F.col("ordered_again").cast("int").alias("ordered_again_in_check"),
        vector_to_array("probability")[1].alias("check_propensity"))
    return scored_now.join(checked, "customer_id", "left")


def repeat_purchase_by_date(customers: DataFrame, orders: DataFrame, returns: DataFrame, reviews: DataFrame,
                            cut: dt.date, horizon_days: int) -> DataFrame:
    """For customers who ordered before `cut`, the chance of another order in the `horizon_days` from then on.

    Learned one horizon earlier, from outcomes that were known at `cut`; `ordered_again` tells what then happened.
    """
    def known_before(day: dt.date) -> DataFrame:
        eve = day - dt.timedelta(days=1)
        there = customers.where(F.col("signup_date").isNull() | (F.col("signup_date") <= F.lit(eve)))
        return written(customer_features(there, orders, returns, reviews, eve, horizon_days).where("orders_before > 0"), "customer-features")

    train = known_before(cut - dt.timedelta(days=horizon_days))
    scored, chance = _scores(train, known_before(cut), _CUSTOMER_NUMERIC, _CUSTOMER_CATEGORICAL, "ordered_again")
    return scored.select("customer_id", F.col("ordered_again").cast("int").alias("ordered_again"), chance.alias("propensity"))


def propensity_check_auc(scored: DataFrame) -> float | None:
    """Held-out AUC of the propensity model on the check period."""
    test = scored.where(F.col("ordered_again_in_check").isNotNull()).select(
        F.col("check_propensity").alias("_score"), F.col("ordered_again_in_check").cast("double").alias("_label"))
    if test.select("_label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label").evaluate(test)
