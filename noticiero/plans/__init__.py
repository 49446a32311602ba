"""Jobs over the landed tables: each takes (spark, root) and returns a DataFrame.

`root` is the folder holding the landed tables as `<name>.parquet`.  Jobs that
write take an output folder as well.
"""
