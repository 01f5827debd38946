"""Models trained on the feeds: forecasting, risk scoring, imputation, clustering and an index."""
