"""rateloom: ratings analytics on Spark.

The package turns a raw user-item rating feed and an item catalogue into
clean, split tables, exploratory profiles and additive rating models
(a global mean plus item, user, genre and rating-year effects, with
optional shrinkage), all as DataFrame operators that Spark plans and
distributes.

Layout:

* ``functions``  column expressions (text cleaning, time, validation rules)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers for tables, raw text drops and zipped snapshots
* ``plans``      whole jobs wired from the operators, one per report or model
* ``streaming``  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
