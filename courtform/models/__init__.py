"""Distributed linear classifiers.

Models take *examples*: rows with a named vector ``features`` and an integer ``target``. An integer column groups
them into *parts*, such as seasons, and every training or test set is a union of parts. A single pass over the data
therefore serves all folds, and the driver only collects aggregates whose size depends on the feature count.
"""
