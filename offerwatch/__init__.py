"""offerwatch: audit and monitoring jobs for credit-limit offer campaigns on Spark.

The library works on five campaign feeds keyed by account number:

* ``base``          the targeted population with the limit before the campaign and the offer
* ``call_record``   inbound calls, the customer's response to the offer
* ``decision``      credit decisions (``AP`` approved, ``DL`` declined)
* ``change_record`` limit changes actually applied
* ``letter``        notification letters, with code version and customer language

Every operator is a pure function from DataFrames to a DataFrame built from Spark's own
relational operators, so Catalyst prunes columns, pushes filters into the Parquet scans and
plans the joins. ``offerwatch.plans.jobs`` wraps each operator as a job that reads the feeds
from a folder; ``offerwatch.streaming`` keeps some of the results current from streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
