"""tracewise: Spark jobs for observing large-language-model request logs.

The package turns a day-partitioned table of model calls into fleet reports
(spend, tokens, latency percentiles, failure rates, throughput), detects drift
in response and prompt text, trains and evaluates a hallucination detector and
grades every model on a quality scorecard.  Every stage is a Spark DataFrame
plan; nothing passes row data through the driver.
"""

__version__ = "0.1.0"
