"""acctguard: explainable account risk scoring on Spark.

The library cleans an export of social-network accounts, evaluates
weighted risk rules, gives every account a 0-100 score and a tier, and
derives review queues, KPIs, analyst reports, distribution statistics,
rule evaluations, IP clusters and streaming views of an update feed.
Every operator is a lazy ``DataFrame -> DataFrame`` transformation built
from native Spark expressions.
"""

__all__ = ["schema"]
