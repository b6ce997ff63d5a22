"""marquee: Spark jobs that build and analyse a film and TV review data set.

The library turns stored web pages and exported CSV rows into clean tables:
actor lists and biographies, per-title credit roll-ups, crawled and exported
reviews, and lexicon-and-rule sentiment labels.  Every job is a composition of
DataFrame operations; the only Python that runs on executors is the small HTML
page pass in :mod:`marquee.functions.html`.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
