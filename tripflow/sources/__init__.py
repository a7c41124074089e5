"""Reading and writing the input tables, the lake, the warehouse and lake listings."""
