"""Predefined jobs. Each takes a SparkSession and a recording directory and returns a DataFrame.

Jobs that write also take `work_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Reusing a `work_dir` resumes from its checkpoints and tables.
"""
