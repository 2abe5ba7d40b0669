"""funnelkit: marketing and sales funnel analytics on Spark.

Raw ad spend, web visits, CRM contacts, meetings and deals become one long
fact table (``funnelkit.operators.facts``); reports, KPIs, inside-sales
scorecards, streams and models are DataFrame operators over it.
"""
