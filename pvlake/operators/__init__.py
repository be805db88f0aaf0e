"""DataFrame -> DataFrame operators: contracts, reshaping, keyed loads, lifecycle, analytics."""
