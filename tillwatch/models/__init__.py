"""Fitted models. Each is trained on a table, saved as plain files and applied to batch or streaming DataFrames."""
