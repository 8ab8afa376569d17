"""Statistical models of hiring, fitted on the full dataset with Spark."""
