"""tracelens: Spark analyses of compute-cluster traces.

Readers in `tracelens.sources` turn the raw trace into typed DataFrames; the
analyses in `tracelens.plans` are lazy DataFrame -> DataFrame functions built
only from Spark's own operators, so one plan runs unchanged on a laptop or a
cluster; `tracelens.streaming` keeps results current as files arrive.
`python -m tracelens` runs the report, the conversion to Parquet and the
quality check from the command line.
"""

__version__ = "0.1.0"
