"""Spark ML models over the clean observation table (training and scoring run on the cluster)."""
