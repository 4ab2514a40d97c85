"""Business logic: DataFrame transformations and a few classes that persist their results.

Partner ids are always matched exactly. Where possible, deliveries are aggregated before being joined
to the registry, which also reduces skew from partners that send a large share of them.
"""
