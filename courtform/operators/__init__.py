"""DataFrame operators. They take and return DataFrames and are independent of the storage layer."""
