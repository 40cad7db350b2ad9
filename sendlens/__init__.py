"""sendlens: messaging-campaign analytics on Spark.

From an outbound message log, an account-to-product mapping and a product
activity log, sendlens computes monthly delivery volumes and costs, delivery
and click funnels per product, audience segments by activity and message
frequency, campaign performance, data-quality audits and the dashboard
reports built on top of them. Every step is a DataFrame transformation, so
Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
