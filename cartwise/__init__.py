"""cartwise: shopper purchase analytics on Spark.

Basket line items, a product catalog and a promotion calendar go in; data
quality audits, household profiles, brand loyalty and pairing, coupon and
promotion effects, recency-frequency-monetary tables and k-means household
segments come out. Every operator is a DataFrame-to-DataFrame function built
from Spark SQL expressions, so Catalyst plans it and it runs at cluster scale.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
