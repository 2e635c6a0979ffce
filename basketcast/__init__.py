"""Customer purchase analytics on Spark.

From receipt lines and a table of product traits, the package builds recency, frequency,
revenue and purchase-gap features, segments customers, predicts how soon each customer will
order again, recommends products by blending reorder rates with content-based and
collaborative scores, and backtests those recommendations against each customer's next order.

Every operator is a function from DataFrames to a DataFrame; the jobs in ``basketcast.plans``
compose them into the end-to-end runs, and ``basketcast.streaming`` keeps a few of the results
current from a stream of receipt lines.
"""

from datetime import date

#: Default as-of date of the recommender and training cutoff of the timing model.
DEFAULT_AS_OF = date(2022, 9, 30)

__all__ = ["DEFAULT_AS_OF"]
