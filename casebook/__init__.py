"""casebook: business-analytics jobs for Spark DataFrames.

The package profiles, cleans and analyses operational tables (deliveries and
recipes, loyalty sales, subscriptions and billing, bank ledgers, weekly retail
facts and web clickstreams).  Every job is a plain function that builds a
logical plan with built-in Spark expressions, so Catalyst and adaptive query
execution choose the physical strategy.

Layout:

* ``sources``   - table scans under declared schemas, and table sinks.
* ``functions`` - column expressions shared by the jobs (placeholders, id
  lists, short dates, Sunday-first weeks, exact half-up ratios).
* ``operators`` - reusable DataFrame operators (ranking, series expansion,
  string aggregation, data-quality audits).
* ``plans``     - the business jobs, one module per domain.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
