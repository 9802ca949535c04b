"""ordermill: order-feed cleaning, incremental loading and serving marts on Spark.

Every operator is a ``DataFrame -> DataFrame`` function or a Spark job built from
them. Paths, keys, cursor columns and rules are parameters; the shop-order
feed is one configuration of them.
"""
