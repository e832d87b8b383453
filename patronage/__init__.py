"""patronage: customer-lifecycle analytics on Apache Spark.

Loyalty analytics over purchase records (spend, visits, first and favourite
products, behaviour around loyalty enrolment, points) and subscription
analytics over plan change logs (journeys, churn, conversion, point-in-time
plan mix, time to upgrade, recurring payment schedules).

Every analytic is a lazy ``DataFrame -> DataFrame`` operator built from Spark
built-in expressions, so Catalyst plans it and Tungsten runs it.  Jobs in
``patronage.plans`` bind operators to tables on storage and write results.
"""

__version__ = "0.1.0"
