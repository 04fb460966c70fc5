"""Row, grouping, join, iteration and lookup operators over DataFrames."""
