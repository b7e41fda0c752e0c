"""apmlake: application-monitoring inventory, availability, event and license
analytics on Spark DataFrames.

The package turns controller extracts (applications, tiers, nodes, servers,
snapshots, metric points, violations, events and raw REST payloads) into report
tables. Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans the whole chain and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
