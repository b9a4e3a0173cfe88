"""marketlens: e-commerce marketing and shop-behaviour analytics on Spark.

The package cleans five raw tables (message sends, campaigns, shop events,
first purchases and friendships), shapes them into a relational model, a
nested document model and a property graph, and answers campaign,
recommendation, search, profiling and data-quality questions over them.
Every step is a DataFrame transformation, so Catalyst plans it and the work
spreads over the cluster.
"""

from marketlens.model import ShopModel

__all__ = ["ShopModel"]
