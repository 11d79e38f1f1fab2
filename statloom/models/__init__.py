"""Regression, classification and clustering.

Training data stays on the executors. A fitted model stores only its parameters: coefficients, tree
nodes or cluster centres.
"""
