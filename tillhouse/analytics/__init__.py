"""Business reports on the silver and gold models: revenue, customers, baskets and approximate aggregates.

Parameter names follow :mod:`tillhouse.models.gold`. Input rows are not deduplicated
unless a report says otherwise.
"""
