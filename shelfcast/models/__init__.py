"""Scalers and forecasters: fitted across the cluster, saved as tables, applied to DataFrames."""
