"""Forecasters, generators and critics.

Training examples stay on the executors. Each task reduces its rows to model-sized partial sums,
Spark aggregates them, and only the total is collected to the driver to update the model.
"""
