"""Built-in jobs. Each takes a SparkSession and a directory of input datasets and returns a DataFrame.

Inputs are never modified. Jobs that publish a table or model overwrite the previous version under
`spark.roadmart.output`. Load, merge and streaming jobs create a new warehouse from their inputs under
`spark.checkpoint.dir`. To maintain a persistent warehouse, use `roadmart.plans`.
"""
