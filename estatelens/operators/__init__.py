"""DataFrame -> DataFrame operators: filters, reports, profiling, features, models, scoring."""
