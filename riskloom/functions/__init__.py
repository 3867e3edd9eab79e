"""Column expressions. Nothing here triggers a Spark job or leaves the JVM."""

from pyspark import cloudpickle

from riskloom.functions import batches

# Pickle the Arrow batch helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(batches)
