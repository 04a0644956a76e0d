"""Models trained on the history for forecasting, estimation, clustering and outlier scoring."""
