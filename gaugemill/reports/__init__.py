"""Reports over samples, feeds and index documents. They return DataFrames and write nothing."""
