"""claimwise: a Spark-native batch audit of health-insurance claims.

Raw daily deliveries (claims, members, providers, diagnosis codes) are typed into
bronze tables, folded into current silver tables by upserts and keyed
replacement, validated for duplicates and broken references, and published as a
gold report of the claims that need review, with the reasons.

Every step is a DataFrame function that runs on stock Apache Spark:

* ``claimwise.sources``   - reading feeds and writing tables
* ``claimwise.functions`` - column expressions (typing, code lists, findings)
* ``claimwise.operators`` - reusable relational building blocks (upserts,
  folds over deliveries, graph components, similarity joins, sampling)
* ``claimwise.plans``     - the audit jobs and reports built from them
* ``claimwise.streaming`` - the same jobs driven by Structured Streaming
"""

__version__ = "0.1.0"
