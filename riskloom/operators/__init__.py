"""DataFrame-to-DataFrame transformations, independent of storage locations."""

from pyspark import cloudpickle

from riskloom.operators import bucket_passes

# Pickle the NumPy code by value so executors do not need this package installed.
for module in (bucket_passes,):
    cloudpickle.register_pickle_by_value(module)
