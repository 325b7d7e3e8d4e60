"""Graph algorithms on the trip network, with locations as nodes and routes as edges.

Trips are scanned once and aggregated into a materialized edge table. Iterations run on that table,
and only the convergence metrics are collected to the driver.
"""
