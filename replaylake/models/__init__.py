"""MLlib models over the Silver tables, with their feature engineering and holdout evaluation."""
