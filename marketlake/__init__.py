"""marketlake: a Spark-native warehouse for marketplace order data.

Raw daily exports (orders, items, customers, payments, reviews, products,
sellers, geolocation, category names) are conformed into typed, keyed tables
with quarantine for bad rows, checked by quality rules, and turned into an
item-level sales fact and daily marts. Every step is a DataFrame
transformation that Catalyst plans; jobs in ``marketlake.plans`` persist them.
"""

__version__ = "0.1.0"
