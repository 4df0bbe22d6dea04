"""DataFrame operators that take DataFrames and parameters and are independent of storage paths."""
