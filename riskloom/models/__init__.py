"""Training, tuning, loading and explaining risk models."""

from pyspark import cloudpickle

from riskloom.models import (
    isotonic,
    kmeans_passes,
    level_passes,
    logistic_passes,
    task_trees,
)

# Pickle these array modules by value so executors do not need this package installed.
for module in (
    isotonic,
    kmeans_passes,
    level_passes,
    logistic_passes,
    task_trees,
):
    cloudpickle.register_pickle_by_value(module)
