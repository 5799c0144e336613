"""oddsflow: cross-bookmaker odds comparison and arbitrage detection on Spark.

Stored bookmaker API responses become raw offers, raw offers become quotes in
one shared vocabulary, and quotes quoted once by each of two bookmakers become
ranked arbitrage opportunities.  Every step is a DataFrame transformation with
declared schemas and native Spark expressions.
"""

__version__ = "0.1.0"
