"""lotlens: Spark-native analytics over marketplace listing feeds.

The package turns raw, all-text listing records (used-car adverts) into typed
rows and answers three families of reports over them:

* model statistics: price range, mean and model years per make and model;
* price bands: listings, days on market and top description words per city,
  model year and price band;
* similar models: groups of models whose mean horsepower and engine
  displacement lie within a tolerance, found with a grid equi-join and a
  distributed connected-components search.

Layout:

``functions``  Column expressions: number parsing, text trimming, tokenisers,
               exact half-up means, report number formatting.
``sources``    Table loading, raw CSV drop parsing, report and staging sinks.
``operators``  DataFrame-to-DataFrame building blocks (cleaning, statistics,
               word counts, tolerance join, graph operators).
``plans``      End-to-end jobs, each a function of ``(spark, folder)``.
``streaming``  Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
