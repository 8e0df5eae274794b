"""Statistical models and iterative algorithms: prediction, effect estimation, entity resolution and robust centroids."""
