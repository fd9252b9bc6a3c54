"""DataFrame operators of the warehouse, mart, features, models and reports."""
