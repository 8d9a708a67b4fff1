"""ebbflow: customer-retention analytics for app clickstream exports, on Spark.

The package turns a nested analytics export into flat events, sessions,
point-in-time device features with a churn label, a class-balanced logistic
churn model with Wald tests, odds-ratio reports, scores, survival tables and
deposit trends.  Every step is a DataFrame transformation that Spark plans and
distributes; only model-sized tables (coefficients, level lists, class counts)
ever reach the driver.

Layout:

* ``sources``   -- declared-schema readers, snapshot tables, views and models.
* ``functions`` -- column expressions (parameter lookup, dates, hashing, ...).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- runnable jobs over an export folder and multi-stage pipelines.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
