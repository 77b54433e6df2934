"""Clustering and churn modelling. Rows stay on the executors; only bounded summaries are collected to the driver."""
