"""Predictive jobs on the funnel: won-deal propensity of marketing contacts and
a weekly lead forecast per city.

The feature tables are Spark aggregations over whole inputs. The propensity
model is a Spark ML pipeline (distributed fitting); the forecast fits one
small least-squares model per city with numpy inside ``applyInPandas`` -
each group is one city's weekly series, bounded by the calendar, not by
the data volume.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.text import strip_word
from funnelkit.operators.deals import current_deals
from funnelkit.operators.facts import lead_facts, spend_facts
from funnelkit.operators.joins import small_side

PROPENSITY_CATEGORICAL = ("digital_channel", "product_stated", "city", "source_kind", "create_dow")
PROPENSITY_NUMERIC = ("create_month_of_year", "service_len", "has_location_text")


def propensity_features(
    contacts: DataFrame, deals: DataFrame, geo: DataFrame, config: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per marketing contact: its features and whether it became a Closed Won deal."""
    sites = small_side(geo.select("location_id", F.col("city").alias("site_city")))
    won = (
        current_deals(deals)
        .groupBy("contact_id")
        .agg(F.max((F.col("pipeline_stage") == config.won_stage).cast("int")).alias("won"))
    )
    marketing = contacts.where(F.col("acquisition_channel") == config.marketing_channel)
    base = marketing.join(sites, "location_id", "left").join(won, "contact_id", "left")
    source = F.lower(F.coalesce(F.col("acquisition_source"), F.lit("")))
    return base.select(
        "contact_id",
        "create_date",
        F.coalesce(F.col("digital_channel"), F.lit("none")).alias("digital_channel"),
        F.coalesce(strip_word("product", config.brand_word), F.lit(config.unspecified)).alias("product_stated"),
        F.coalesce(F.col("site_city"), F.lit(config.unspecified)).alias("city"),
        F.when(source.contains("outreach"), "outreach").when(source == "", "none").otherwise("other").alias(
            "source_kind"
        ),
        F.dayofweek("create_date").cast("string").alias("create_dow"),
        F.month("create_date").cast("double").alias("create_month_of_year"),
        F.least(F.length(F.coalesce(F.col("service"), F.lit(""))), F.lit(200)).cast("double").alias("service_len"),
        F.col("location").isNotNull().cast("double").alias("has_location_text"),
        F.coalesce(F.col("won"), F.lit(0)).cast("double").alias("label"),
    )


def lead_won_propensity(
    features: DataFrame,
    mature_before: dt.date,
    holdout_fraction: float = 0.2,
    seed: int = 7,
    max_iter: int = 50,
    reg_params: tuple[float, ...] = (0.01, 0.1, 1.0),
) -> DataFrame:
    """Fits a logistic regression on contacts created before ``mature_before`` and scores every contact.

    Contacts created earlier have had time to close, so their outcome is
    known; a seeded hash of the contact id holds out ``holdout_fraction``
    of them to measure accuracy. Returns contact_id, create_date, label,
    split ('train', 'holdout' or 'recent') and propensity in [0, 1].
    The L2 strength is chosen from ``reg_params`` by log loss on a
    validation slice of the training contacts, so features without signal
    shrink towards the base rate instead of fitting noise.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    bucket = F.pmod(F.xxhash64(F.col("contact_id"), F.lit(seed)), F.lit(1000)) / F.lit(1000.0)
    split = (
        F.when(F.col("create_date") >= F.lit(mature_before), F.lit("recent"))
        .when(bucket < holdout_fraction, F.lit("holdout"))
        .otherwise(F.lit("train"))
    )
    data = features.withColumn("split", split)
    indexed = [f"{c}_ix" for c in PROPENSITY_CATEGORICAL]
    encoded = [f"{c}_oh" for c in PROPENSITY_CATEGORICAL]
    stages = [
        StringIndexer(inputCols=list(PROPENSITY_CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + list(PROPENSITY_NUMERIC), outputCol="features"),
    ]
    train = data.where(F.col("split") == "train")
    reg = _choose_reg(train, stages, reg_params, max_iter, seed)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    model = Pipeline(stages=[*stages, lr]).fit(train)
    scored = model.transform(data)
    return scored.select(
        "contact_id",
        "create_date",
        F.when(F.col("split") != "recent", F.col("label").cast("int")).alias("label"),
        "split",
        vector_to_array("probability")[1].alias("propensity"),
    )


def _log_loss(scored: DataFrame) -> float:
    from pyspark.ml.functions import vector_to_array

    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.agg(F.avg(loss)).first()[0]


def _choose_reg(train: DataFrame, stages: list, reg_params, max_iter: int, seed: int) -> float:
    """The regParam with the lowest log loss on a seeded validation slice of ``train``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression

    if len(reg_params) == 1:
        return reg_params[0]
    slot = F.pmod(F.xxhash64(F.col("contact_id"), F.lit(seed + 1)), F.lit(4))
    fit_part, check_part = train.where(slot != 0), train.where(slot == 0)
    losses = {}
    for reg in reg_params:
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
        model = Pipeline(stages=[*stages, lr]).fit(fit_part)
        losses[reg] = _log_loss(model.transform(check_part))
    return min(losses, key=losses.get)


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("week", T.DateType()),
        T.StructField("forecast_leads", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("assumed_spend", T.DoubleType()),
        T.StructField("history_weeks", T.IntegerType()),
    ]
)


def weekly_history(contacts: DataFrame, spend: DataFrame, geo: DataFrame, config: FunnelConfig = DEFAULT_CONFIG):
    """Weekly leads and spend per city, from the fact's lead and spend rows."""
    leads = (
        lead_facts(contacts, geo, config)
        .groupBy("city", F.col("event_week").alias("week"))
        .agg(F.sum("value").cast("double").alias("leads"))
    )
    cost = (
        spend_facts(spend, geo, config)
        .groupBy("city", F.col("event_week").alias("week"))
        .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("spend"))
    )
    return leads.join(cost, ["city", "week"], "full").select(
        "city", "week", F.coalesce("leads", F.lit(0.0)).alias("leads"), F.coalesce("spend", F.lit(0.0)).alias("spend")
    )


def _fit_city(horizon: int, half_life: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        city = pdf["city"].iloc[0]
        n = len(pdf)
        t = np.arange(n, dtype=float)
        y = pdf["leads"].to_numpy(dtype=float)
        s = pdf["spend"].to_numpy(dtype=float)
        assumed = float(s[-4:].mean()) if n else 0.0
        if n >= 4:
            x = np.column_stack([np.ones(n), t, s])
            weight = 0.5 ** ((n - 1 - t) / half_life)
            root = np.sqrt(weight)
            coef, *_ = np.linalg.lstsq(x * root[:, None], y * root, rcond=None)
            resid = y - x @ coef
            effective = weight.sum() ** 2 / (weight**2).sum()  # so many equally weighted weeks say as much
            sigma = float(np.sqrt((weight * resid**2).sum() / weight.sum() * effective / max(effective - 3, 1)))
        else:
            coef = np.array([y.mean() if n else 0.0, 0.0, 0.0])
            sigma = float(y.std()) if n else 0.0
        last = pd.Timestamp(pdf["week"].iloc[-1]) if n else None
        rows = []
        for h in range(1, horizon + 1):
            pred = float(coef[0] + coef[1] * (n - 1 + h) + coef[2] * assumed)
            pred = max(pred, 0.0)
            week = (last + pd.Timedelta(weeks=h)).date() if last is not None else None
            rows.append((city, week, pred, max(pred - 1.96 * sigma, 0.0), pred + 1.96 * sigma, assumed, n))
        return pd.DataFrame(rows, columns=[f.name for f in FORECAST_SCHEMA.fields])

    return fit


def weekly_leads_forecast(history: DataFrame, horizon: int = 8, half_life: float = 26) -> DataFrame:
    """Leads per city for the ``horizon`` weeks after each city's last week.

    Per city, leads are regressed on a linear trend and the week's spend
    over its whole history, where a week counts half as much as one
    ``half_life`` weeks later; future spend is assumed at the trailing
    four-week mean. ``lower``/``upper`` are a 95% band from the residuals.
    """
    return history.groupBy("city").applyInPandas(_fit_city(horizon, half_life), FORECAST_SCHEMA)


def backtest_weeks(history: DataFrame, holdout: int) -> tuple[DataFrame, DataFrame]:
    """(training history, held-out last ``holdout`` weeks of each city)."""
    from pyspark.sql import Window

    w = Window.partitionBy("city").orderBy(F.col("week").desc())
    ranked = history.withColumn("back", F.row_number().over(w))
    return ranked.where(F.col("back") > holdout).drop("back"), ranked.where(F.col("back") <= holdout).drop("back")
