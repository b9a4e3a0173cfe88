"""Keyword search over product category codes.

The text index is an ordinary table of postings (product_pk, term, tf,
doc_len). Query terms are a tiny DataFrame joined to the postings, so a search
reads the postings once and shuffles only matched rows. BM25 document
frequencies are a grouped count of the postings; the corpus size and mean
length are a single-row aggregate crossed in by a broadcast of one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scalar import terms
from marketlens.model import ShopModel

DEFAULT_KEYWORDS = "electronics.audio.headset"
BM25_K1 = 1.2
BM25_B = 0.75


def build_text_index(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Postings (id, term, tf, doc_len) of a text column; texts without terms give no rows."""
    tokenised = docs.where(F.col(text_col).isNotNull()).select(id_col, terms(text_col).alias("_terms"))
    tokenised = tokenised.where(F.size("_terms") > 0).withColumn("doc_len", F.size("_terms"))
    exploded = tokenised.select(id_col, "doc_len", F.explode("_terms").alias("term"))
    return exploded.groupBy(id_col, "term").agg(
        F.count(F.lit(1)).cast("int").alias("tf"), F.first("doc_len").cast("int").alias("doc_len")
    ).select(id_col, "term", "tf", "doc_len")


def product_text_index(model: ShopModel) -> DataFrame:
    return build_text_index(model.product_documents, "product_pk", "category_code")


def query_terms(spark, keywords: str) -> DataFrame:
    """The distinct terms of a query text, tokenised exactly like the index."""
    return (
        spark.range(1)
        .select(F.explode(F.array_distinct(terms(F.lit(keywords)))).alias("term"))
    )


def cards_with_code(model: ShopModel) -> DataFrame:
    """Every product card with its product's id and category code."""
    products = model.relational_products.select("product_pk", "product_id", "category_code")
    return model.product_cards.join(products, "product_pk").select("product_card_pk", "product_id", "brand", "category_code")


def match_products(model: ShopModel, code: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Product cards whose product's category code equals ``code`` exactly."""
    return cards_with_code(model).where(F.col("category_code") == code).drop("product_card_pk")


def match_products_by_terms(model: ShopModel, all_of: str = "", any_of: str = "", none_of: str = "") -> DataFrame:
    """Product cards whose category code has every term of ``all_of``, one of ``any_of`` at least and none of ``none_of``.

    Each parameter is a text whose terms are found like those of a code; one
    without terms sets no condition. A product without a code never matches.
    The catalogue is filtered where it is read, before cards are joined.
    """
    cards = cards_with_code(model).where(F.col("category_code").isNotNull())
    own = terms("category_code")
    wanted = [terms(F.lit(text)) for text in (all_of, any_of, none_of)]
    return cards.where(
        (F.size(F.array_except(wanted[0], own)) == 0)
        & ((F.size(wanted[1]) == 0) | F.arrays_overlap(wanted[1], own))
        & ~F.arrays_overlap(wanted[2], own)
    )


def search_any(model: ShopModel, keywords: str = DEFAULT_KEYWORDS, index: DataFrame | None = None) -> DataFrame:
    """Products with any query term, scored by the summed share tf / doc_len."""
    index = index if index is not None else product_text_index(model)
    hits = index.join(F.broadcast(query_terms(model.spark, keywords)), "term")
    scored = hits.groupBy("product_pk").agg(F.sum(F.col("tf") / F.col("doc_len")).alias("score"))
    brands = model.product_documents.select("product_pk", "brand")
    return scored.join(brands, "product_pk", "left").select("product_pk", "brand", "score").orderBy(
        F.desc("score"), "product_pk"
    )


def search_bm25(
    model: ShopModel,
    keywords: str = DEFAULT_KEYWORDS,
    k1: float = BM25_K1,
    b: float = BM25_B,
    index: DataFrame | None = None,
) -> DataFrame:
    """BM25 relevance (Robertson and Zaragoza, 2009) of products to the query."""
    index = index if index is not None else product_text_index(model)
    docs = index.select("product_pk", "doc_len").distinct()
    corpus = docs.agg(F.count(F.lit(1)).alias("N"), F.avg("doc_len").alias("avgdl"))
    q = F.broadcast(query_terms(model.spark, keywords))
    df = index.join(q, "term").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    hits = index.join(q, "term").join(df, "term").crossJoin(F.broadcast(corpus))
    idf = F.log(F.lit(1.0) + (F.col("N") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    norm = F.col("tf") + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("doc_len") / F.col("avgdl"))
    term_score = idf * F.col("tf") * F.lit(k1 + 1.0) / norm
    scored = hits.groupBy("product_pk").agg(F.sum(term_score).alias("score"))
    brands = model.product_documents.select("product_pk", "brand")
    return scored.join(brands, "product_pk", "left").select("product_pk", "brand", "score").orderBy(
        F.desc("score"), "product_pk"
    )


def full_text_search(model: ShopModel, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Exact code match, any-term ranking and BM25 ranking as one long result."""
    index = product_text_index(model)
    match = match_products(model, keywords).select(
        F.lit("match").alias("method"),
        "product_id",
        F.lit(None).cast("bigint").alias("product_pk"),
        "brand",
        F.lit(None).cast("double").alias("score"),
    )

    def ranked(method: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(method).alias("method"), F.lit(None).cast("int").alias("product_id"), "product_pk", "brand", "score")

    return match.unionByName(ranked("any", search_any(model, keywords, index))).unionByName(
        ranked("bm25", search_bm25(model, keywords, index=index))
    )
