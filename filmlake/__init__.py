"""filmlake: viewing-log analytics on Spark.

Many users upload exports of their film logs (watched, ratings, diary,
watchlist, likes).  A shared metadata cache holds one JSON document per looked-up
film.  The package stages both, builds mart tables for serving, and offers the
dashboard figures, rankings and watchlist picks as DataFrame functions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
