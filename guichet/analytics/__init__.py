"""Reports on workload, clients, requests, data quality and log health.

Standard window functions run only on aggregated rows, whose count is bounded by the date range or
the topic layout. Ticket-level windows use `guichet.operators.ordered`.
"""
