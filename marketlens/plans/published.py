"""Questions answered from a published relational model, without the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.model import PublishedModel
from marketlens.plans.campaigns import DEFAULT_AS_OF, DEFAULT_DAYS, DEFAULT_K, campaign_effectiveness
from marketlens.plans.recommend import DEFAULT_USER_ID, friend_purchase_recs
from marketlens.plans.search import DEFAULT_KEYWORDS, cards_with_code

ANSWER = {"campaign_id": "bigint", "campaign_type": "string", "product_card_pk": "bigint"}


def _part(question: str, answers: DataFrame, value: Column) -> DataFrame:
    """Answers in the common columns; those that a question doesn't use are null."""
    own = [(F.col(c) if c in answers.columns else F.lit(None)).cast(t).alias(c) for c, t in ANSWER.items()]
    return answers.select(F.lit(question).alias("question"), *own, value.cast("double").alias("value"))


def ask(
    model: PublishedModel,
    user_id: int = DEFAULT_USER_ID,
    code: str = DEFAULT_KEYWORDS,
    days: int = DEFAULT_DAYS,
    as_of: dt.datetime = DEFAULT_AS_OF,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The best campaigns, the products a user's friends bought and the cards of a category code.

    One long result: ``question`` ('campaigns', 'recommendations' or 'search'),
    the ids it is about, and ``value``, the conversion rate or popularity.
    """
    found = cards_with_code(model).where(F.col("category_code") == code)
    return (
        _part("campaigns", campaign_effectiveness(model, days, as_of, k), F.col("conversion_rate"))
        .unionByName(_part("recommendations", friend_purchase_recs(model, user_id, k), F.col("popularity_score")))
        .unionByName(_part("search", found, F.lit(None)))
    )
