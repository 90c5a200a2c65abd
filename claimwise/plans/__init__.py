"""Jobs over a folder of raw tables: (spark, input_dir, ...) -> DataFrame, each with
a SQL statement of its result where one can be stated."""
