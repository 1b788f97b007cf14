"""Distributed price regressors, fitted separately for each universe."""
