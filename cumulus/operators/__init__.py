"""DataFrame -> DataFrame operators.  All are lazy: none collects or changes session settings,
except the explicit validation checks, which run one aggregation and raise on failure."""
