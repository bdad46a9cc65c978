"""DataFrame -> DataFrame analytics: cleaning, quality, features, exploration,
segmentation (k-means, DBSCAN), forecasting, churn, inventory, drift, and the
distributed helpers they share (exact quantiles, global ranking)."""
