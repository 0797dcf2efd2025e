"""splitstat: metric-reliability analytics on Spark.

The package turns a raw play-by-play feed into typed tables, numbers each
team's games, aggregates declared team metrics per game and measures how
trustworthy those metrics are: split-half reliability with bootstrap
intervals, predictive validity against later results, and the effect of
leave-one-game-out opponent adjustment.  Everything is expressed as
DataFrame transformations over built-in Spark expressions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
