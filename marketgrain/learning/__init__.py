"""ML models trained on marketplace history. All are fitted on the full training set, using aggregations or MLlib."""
