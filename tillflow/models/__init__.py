"""Models that are trained and applied on the cluster, using MLlib or DataFrame aggregations."""
