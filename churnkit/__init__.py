"""churnkit: subscription churn analytics on Apache Spark.

Load typed customer, plan, subscription, delivery, complaint and credit
tables (from stored Parquet tables or from raw ``;``-delimited feed
lines), label customers as churned or retained at a cutoff date, report
on complaints, credits and renewals, build per-customer features and
train and evaluate a logistic-regression churn model against a constant
baseline.  Everything is expressed as DataFrame / MLlib jobs so that
Catalyst plans the work and executors do it.
"""

from churnkit.schemas import TABLE_SCHEMAS, TABLE_NAMES

__all__ = ["TABLE_SCHEMAS", "TABLE_NAMES"]
