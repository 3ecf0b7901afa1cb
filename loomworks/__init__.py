"""loomworks: a Spark-native warehouse and customer-analytics library for a handmade-goods marketplace.

The library folds order exports of several source layouts into a star-schema warehouse
(three dimensions and an order fact, upserted by natural key with stable surrogate ids) and
keeps a monthly customer report up to date incrementally. Every step is a DataFrame-to-DataFrame
function; reading and writing stay at the edges (``loomworks.sources``).
"""

__all__ = ["schemas", "session"]
