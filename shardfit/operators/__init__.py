"""Distributed operators: ranking and sharding, fits, mixtures, evaluation."""

from pyspark import cloudpickle

from shardfit.operators import kernels, newton, solvers

# Task-side code travels by value, so workers need only NumPy, pandas and PyArrow.
for _module in (kernels, newton, solvers):
    cloudpickle.register_pickle_by_value(_module)
